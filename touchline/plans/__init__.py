"""Models and jobs: staging, intermediate and mart tables, reports and checks."""
