"""Secrets in texts: known forms, and strings of high entropy, in Spark SQL expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Assignments to a telling name; the value counts from six characters on.
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "[0-9a-f]{24,}"
# Unbroken strings with a letter and a digit, as keys without a known form have.
_KEY_LETTER = "[A-Za-z0-9+/_-]"
CANDIDATE = f"(?<!{_KEY_LETTER})(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z]){_KEY_LETTER}{{20,}}"

WINDOW = 20
# Matches whose places are summed up together.
GROUP = 64
# Least entropy in bits of some window, by the characters that a string consists of.
THRESHOLDS = {"^[0-9a-fA-F]+$": 3.0, "^[0-9a-z]+$|^[0-9A-Z]+$": 3.6, "^.*$": 3.8}
_DATE, _TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}", "[0-9]{2}[_-]?[0-9]{2}([_-]?[0-9]{2})?"
_DIGESTS = {"md5": 128, "sha1": 160, "sha224": 224, "sha256": 256, "sha384": 384, "sha512": 512}
# What may stand before a string without saying anything about it.
LABEL = f"^({_DATE}([T_-]{_TIME})?[T_-]|(sha|md)[0-9]+-)"
# Harmless strings of high entropy: UUIDs, dates and times, file digests with their name, paths of words.
ALLOWED = (
    "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    f"{_DATE}[T_-]{_TIME}([_-]?[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}-?[0-9]{{2}})?",
    *(f"{name}-([0-9A-Fa-f]{{{bits // 4}}}|{_KEY_LETTER}{{{-(-bits // 6)}}})" for name, bits in _DIGESTS.items()),
    "([A-Z]?[a-z]+|[0-9]{1,4})([/_-]([A-Z]?[a-z]+|[0-9]{1,4}))+",
)

_SPAN = "struct<start: bigint, rank: int, end: bigint, kind: string>"


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spans(pattern: str, kind: str, rank: int, keep: str = "true") -> str:
    """SQL for the spans of a pattern in ``text``, in code points.

    Splitting at the matches gives the stretches between them, so running sums
    of both lengths give the places; nothing follows the last one. The sums run
    within groups of ``GROUP`` matches and over the groups, as each step copies
    the list that it extends. ``keep`` may refuse a match ``m``.
    """
    p = _quoted(pattern)
    places = "CAST(array() AS array<struct<start: bigint, end: bigint, m: string>>)"
    return f"""
    transform(
      filter(
        flatten(aggregate(
          transform(
            array(zip_with(split(text, {p}, -1), regexp_extract_all(text, {p}, 0), (gap, m) -> named_struct('gap', length(gap), 'm', m))),
            pieces -> transform(sequence(0, (size(pieces) - 1) div {GROUP}), g -> aggregate(
              slice(pieces, g * {GROUP} + 1, {GROUP}),
              named_struct('at', 0L, 'found', {places}),
              (s, x) -> named_struct(
                'at', s.at + x.gap + coalesce(length(x.m), 0),
                'found', concat(s.found, array(named_struct('start', s.at + x.gap, 'end', s.at + x.gap + length(x.m), 'm', x.m))))))
          )[0],
          named_struct('at', 0L, 'groups', CAST(array() AS array<array<struct<start: bigint, end: bigint, m: string>>>)),
          (s, g) -> named_struct(
            'at', s.at + g.at,
            'groups', concat(s.groups, array(transform(g.found, x -> named_struct('start', s.at + x.start, 'end', s.at + x.end, 'm', x.m)))))
        ).groups),
        x -> x.m IS NOT NULL AND {keep.replace("{m}", "x.m")}),
      x -> named_struct('start', x.start, 'rank', {rank}, 'end', x.end, 'kind', '{kind}'))"""


def _bits(count: str) -> str:
    return f"CASE WHEN {count} > 1 THEN {count} * log2({count}) ELSE 0D END"


def highest_entropy(string: str, window: int = WINDOW) -> str:
    """SQL for the highest Shannon entropy, in bits, of any window of an ASCII string.

    The counts of a window follow from those of the one before: one character
    enters and one leaves, and only their terms of the entropy change. Ten
    counts of six bits share a number, so a step copies a short list; a window
    has at most 63 characters. A string shorter than the window has none: minus infinity.
    """
    unit = "shiftleft(1L, 6 * ({0} % 10))"
    count = "CAST(shiftright(a.counts[{0} div 10], 6 * ({0} % 10)) & 63 AS INT)"
    new, old = "codes[i]", f"codes[i - {window}]"
    leaves = f"i >= {window}"
    was = f"({count.format('c.old')})"
    now = f"({count.format('c.new')} - CASE WHEN c.old = c.new THEN 1 ELSE 0 END)"
    total = f"(a.total + CASE WHEN c.old >= 0 THEN {_bits(f'({was} - 1)')} - ({_bits(was)}) ELSE 0D END + {_bits(f'({now} + 1)')} - ({_bits(now)}))"
    return f"""
    log2({window}) - transform(array(transform(split({string}, ''), c -> ascii(c))), codes -> aggregate(
      transform(codes, (code, i) -> named_struct('new', code, 'old', CASE WHEN {leaves} THEN {old} ELSE -1 END, 'full', i >= {window} - 1)),
      named_struct('counts', array_repeat(0L, 13), 'total', 0D, 'least', double('Infinity')),
      (a, c) -> named_struct(
        'counts', transform(a.counts, (n, place) ->
          n + CASE WHEN place = c.new div 10 THEN {unit.format('c.new')} ELSE 0L END
            - CASE WHEN c.old >= 0 AND place = c.old div 10 THEN {unit.format('c.old')} ELSE 0L END),
        'total', {total},
        'least', CASE WHEN c.full THEN least(a.least, {total}) ELSE a.least END)
    ).least)[0] / {window}"""


def _entropy_keep(allowed: tuple[str, ...]) -> str:
    """SQL that keeps strings of high entropy; what follows a date or a digest's name is judged by itself."""
    limit = "CASE " + " ".join(f"WHEN own RLIKE {_quoted(p)} THEN {bits}D" for p, bits in THRESHOLDS.items()) + " END"
    high = f"{highest_entropy('own')} >= {limit}"
    if not allowed:
        return f"exists(array({{m}}), own -> {high})"
    harmless = _quoted("^(" + "|".join(allowed) + ")$")
    return f"NOT {{m}} RLIKE {harmless} AND exists(array(regexp_replace({{m}}, {_quoted(LABEL)}, '')), own -> NOT own RLIKE {harmless} AND {high})"


def _below(numbers: str, limit: str) -> str:
    """SQL for how many of some sorted numbers are less than a limit, found by halving steps."""
    steps = f"transform(sequence(CAST(log2(greatest(size({numbers}), 1)) AS INT) + 1, 0, -1), e -> shiftleft(1, e))"
    return f"aggregate({steps}, 0, (n, step) -> CASE WHEN n + step <= size({numbers}) AND {numbers}[n + step - 1] < {limit} THEN n + step ELSE n END)"


# A span overlaps as many base spans as start before its end, less those that end before its start.
_APART = f"""
transform(
  array(named_struct('starts', array_sort(base.start), 'ends', array_sort(base.end))),
  b -> filter(secrets, s -> {_below('b.starts', 's.end')} = {_below('b.ends', 's.start + 1')}))[0]"""


def _found(pattern: str, spans: str) -> Column:
    """Spans of texts that hold the pattern at all; most do not and cost one search."""
    return F.expr(f"CASE WHEN text RLIKE {_quoted(pattern)} THEN {spans} ELSE CAST(array() AS array<{_SPAN}>) END")


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add the spans of secrets in ``text`` to every row.

    ``base`` holds assignments to a telling name, access keys and long hex
    strings, each kind leftmost and without overlaps. ``secrets`` adds strings
    with a window of high entropy for their kind of characters, unless they
    match ``allowed`` or overlap a base span. Both are sorted by start, then
    kind; places count code points from 0 and ends are exclusive. A null text
    counts as empty and has no spans; repeated rows are searched one by one;
    an empty table gives no rows. Columns called ``base`` or ``secrets`` are
    replaced, all others stay as they are.
    """
    plain = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    value = f"length(regexp_extract({{m}}, {_quoted(ASSIGNMENT)}, 2)) >= 6"
    base = F.concat(
        _found(ASSIGNMENT, _spans(ASSIGNMENT, "assign", 0, value)),
        _found(ACCESS_KEY, _spans(ACCESS_KEY, "access", 1)),
        _found(HEX_KEY, _spans(HEX_KEY, "hex", 2)),
    )
    entropy = _found(CANDIDATE, _spans(CANDIDATE, "entropy", 3, _entropy_keep(allowed)))
    return (
        plain.withColumn("base", F.array_sort(base))
        .withColumn("secrets", entropy)
        .withColumn("secrets", F.expr(f"CASE WHEN size(secrets) > 0 THEN array_sort(concat(base, {_APART})) ELSE base END"))
    )


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def redact(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Put ``mask`` in place of every secret; null texts, rows and columns stay as they are.

    Overlapping secrets share one mask.
    """
    # Each group of secrets is masked in its own stretch of the text, so that no step copies all of it.
    masked = F.expr(f"""
    aggregate(
      transform(sequence(0, (size(secrets) - 1) div {GROUP}), g -> slice(secrets, g * {GROUP} + 1, {GROUP})),
      named_struct('parts', CAST(array() AS array<string>), 'at', 0L),
      (a, g) -> transform(
        array(substr(text, CAST(a.at + 1 AS INT), CAST(greatest(a.at, array_max(g.end)) - a.at AS INT))),
        part -> named_struct(
          'parts', concat(a.parts, array(aggregate(
            g, named_struct('out', '', 'at', a.at),
            (x, s) -> named_struct(
              'out', concat(x.out, CASE WHEN s.start >= x.at THEN concat(substr(part, CAST(x.at - a.at + 1 AS INT), CAST(s.start - x.at AS INT)), {_quoted(mask)}) ELSE '' END),
              'at', greatest(x.at, s.end))).out)),
          'at', greatest(a.at, array_max(g.end))))[0],
      a -> concat(array_join(a.parts, ''), substr(text, CAST(a.at + 1 AS INT))))""")
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"))
    text = F.when(F.size("secrets") > 0, masked).otherwise(F.col("row.text").cast("string")).alias("text")
    return found.select(*(text if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
