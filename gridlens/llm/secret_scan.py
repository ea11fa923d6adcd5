"""Secrets in texts: known forms by pattern, and unknown ones by how random they look.

Long runs of key-like characters are put through three tests of randomness for
the encoding they seem to be in: even use of the alphabet (chi-squared), the
number of runs above and below its middle, and the correlation of neighbours.
A run counts as a secret if no test speaks against randomness and ordinary text
would hardly look so even. How hardly is decided for all runs of similar length
together, so that at most a stated share of what is reported is ordinary text.

All of it is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.tables import read_documents, stored, texts

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
#: Least characters of an assigned value, and of a run that is tested for randomness.
VALUE_CHARS, RUN_CHARS = 8, 20
RUNS = rf"[A-Za-z0-9+/_-]{{{RUN_CHARS},}}={{0,2}}"
#: Encodings by pattern: alphabet, the chance that two characters of ordinary text written in it are equal,
#: and the chance that a character of ordinary text is in it at all.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef", 0.11, 0.4),
    (r"^[0-9A-F]+$", "0123456789ABCDEF", 0.11, 0.4),
    (r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz", 0.066, 1.0),
    (r"^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.066, 1.0),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.06, 1.0),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz", 0.06, 1.0),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.06, 1.0),
    (r"^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 0.055, 1.0),
    (r"^", "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz", 0.055, 1.0),
)
#: A test speaks against randomness below REJECT; FALSE_SHARE of the reported runs may be ordinary text.
REJECT, FALSE_SHARE = 0.001, 0.05
#: Runs are judged together with those in the same range of lengths.
LENGTHS = (32, 48, 80)


def _matches(text: Column, pattern: str) -> Column:
    """Every leftmost match as (start, end, hit), in code points; positions add up from the text between matches."""
    parts = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
        lambda hit, gap: F.struct(hit.alias("hit"), F.length(gap).alias("gap")),
    )
    walk = F.aggregate(
        F.filter(parts, lambda x: x["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() AS array<struct<start: int, end: int, hit: string>>)").alias("found")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + F.length(x["hit"])).alias("at"),
            F.concat(done["found"], F.array(F.struct((done["at"] + x["gap"]).alias("start"), (done["at"] + x["gap"] + F.length(x["hit"])).alias("end"), x["hit"].alias("hit")))).alias("found"),
        ),
        lambda done: done["found"],
    )
    return F.when(text.rlike(pattern), walk).otherwise(F.expr("cast(array() AS array<struct<start: int, end: int, hit: string>>)"))


def _spans(matches: Column, kind: int) -> Column:
    return F.transform(matches, lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def _normal_tail(z: str) -> str:
    """SQL for the chance that a standard normal value is below ``z``, within 0.3% at any distance."""
    beyond = f"exp(-({z}) * ({z}) / 2) / sqrt(2 * pi()) / (0.661D * abs({z}) + 0.339D * sqrt(({z}) * ({z}) + 5.51D))"
    return f"CASE WHEN {z} < 0 THEN {beyond} ELSE 1 - {beyond} END"


#: SQL for a tested run: ``battery`` is the smallest two-sided chance of the three tests if the run is random,
#: ``ordinary`` the chance that ordinary text of this length keeps to the alphabet and uses it as evenly.
_SYMBOLS = "transform(filter(split(rtrim('=', x.hit), ''), c -> c <> ''), c -> locate(c, x.alphabet) - 1)"
_COUNTED = "aggregate(array_distinct(x.v), 0D, (sum, c) -> sum + pow(size(filter(x.v, d -> d = c)), 2))"
_NEIGHBOURS = "zip_with(slice(x.v, 1, size(x.v) - 1), slice(x.v, 2, size(x.v) - 1), (c, d) -> {})"
_STEPS = (
    f"struct(x.start, x.end, x.k, x.same, x.fits, {_SYMBOLS} AS v)",
    f"""struct(x.start, x.end, x.k, x.same, x.fits, x.v, size(x.v) AS n, aggregate(x.v, 0D, (sum, c) -> sum + c) / size(x.v) AS mean,
        x.k * {_COUNTED} / size(x.v) - size(x.v) AS chi,
        aggregate({_NEIGHBOURS.format('int((2 * c < x.k) <> (2 * d < x.k))')}, 0, (sum, c) -> sum + c) AS turns)""",
    f"""struct(x.start, x.end, x.n, x.fits,
        (x.chi - x.k + 1) / sqrt(2 * (x.k - 1) * (1 - 1 / x.n)) AS z_even,
        (x.turns - (x.n - 1) / 2) / sqrt((x.n - 1) / 4) AS z_runs,
        coalesce(try_divide(aggregate({_NEIGHBOURS.format('(c - x.mean) * (d - x.mean)')}, 0D, (sum, c) -> sum + c),
            aggregate(x.v, 0D, (sum, c) -> sum + pow(c - x.mean, 2))), 1D) * sqrt(x.n) AS z_serial,
        (x.chi - x.k + 1 - (x.n - 1) * greatest(x.k * x.same - 1, 0)) / sqrt(2 * (x.k - 1) + 4 * (x.n - 1) * greatest(x.k * x.same - 1, 0)) AS z_ordinary)""",
    f"""struct(x.start, x.end, {' + '.join(f'int(x.n >= {n})' for n in LENGTHS)} AS band,
        2 * least({_normal_tail('-abs(x.z_even)')}, {_normal_tail('-abs(x.z_runs)')}, {_normal_tail('-abs(x.z_serial)')}) AS battery,
        ceil(10 * (log10({_normal_tail('x.z_ordinary')}) + x.n * log10(x.fits))) AS ordinary)""",
)


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``, the spans of known forms, and ``tested``, every other key-like run with its test results.

    Of a run that touches known forms, each long enough part outside them is tested.
    ``ordinary`` is in tenths of a power of ten, rounded up.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = {kind: _matches(text, pattern) for kind, pattern in PATTERNS.items()}
    found["assign"] = F.filter(found["assign"], lambda x: F.length(F.regexp_extract(x["hit"], PATTERNS["assign"], 1)) >= VALUE_CHARS)
    kinds = [_spans(found[kind], KINDS.index(kind)) for kind in PATTERNS]
    docs = docs.withColumn("base", F.array_sort(F.concat(*kinds))).withColumn("tested", _matches(text, RUNS))
    free = f"""filter(flatten(transform(tested, x -> aggregate(filter(base, b -> b.start < x.end AND x.start < b.end),
        struct(x.start AS at, cast(array() AS array<struct<start: int, end: int>>) AS parts),
        (a, b) -> struct(greatest(a.at, b.end) AS at, concat(a.parts, array(struct(a.at AS start, b.start AS end))) AS parts),
        a -> transform(concat(a.parts, array(struct(a.at AS start, x.end AS end))),
            p -> struct(p.start, p.end, substring(x.hit, p.start - x.start + 1, p.end - p.start) AS hit))))),
        x -> length(rtrim('=', x.hit)) >= {RUN_CHARS})"""
    alphabet, same, fits = ("CASE " + " ".join(f"WHEN x.hit RLIKE r'{e[0]}' THEN {e[k]!r}" for e in ENCODINGS) + " END" for k in (1, 2, 3))
    docs = docs.withColumn("tested", F.expr(f"transform({free}, x -> struct(x.start, x.end, x.hit, {alphabet} AS alphabet, double({same}) AS same, double({fits}) AS fits))"))
    docs = docs.withColumn("tested", F.expr("transform(tested, x -> struct(x.start, x.end, x.hit, x.alphabet, length(x.alphabet) AS k, x.same, x.fits))"))
    for step in _STEPS:
        docs = docs.withColumn("tested", F.expr(f"transform(tested, x -> {step})"))
    return docs


def discovery_limits(tested: DataFrame) -> dict[int, int]:
    """For each range of lengths, the largest ``ordinary`` that still counts as a discovery (Benjamini-Hochberg).

    Only counts per rounded value are compared, a few hundred rows whatever the corpus.
    """
    runs = tested.select(F.explode("tested").alias("x")).select("x.*")
    rows = runs.groupBy("band", F.greatest("ordinary", F.lit(-400)).alias("ordinary")).agg(F.count(F.lit(1)).alias("n")).collect()
    limits = {}
    for band in {r.band for r in rows}:
        mine = sorted((int(r.ordinary), r.n) for r in rows if r.band == band)
        total, seen = sum(n for _, n in mine), 0
        for value, n in mine:
            seen += n
            if 10 ** (value / 10) * total <= FALSE_SHARE * seen:
                limits[band] = value
    return limits


def all_spans(limits: dict[int, int]) -> Column:
    """Base spans and discovered runs of a row made by ``with_spans``, in order."""
    within = " OR ".join(f"(x.band = {band} AND x.ordinary <= {value})" for band, value in sorted(limits.items())) or "false"
    found = f"transform(filter(tested, x -> x.battery >= {REJECT} AND ({within})), x -> struct(x.start, {len(PATTERNS)} AS kind, x.end))"
    return F.expr(f"array_sort(concat(base, {found}))")


def _listed(spans: str) -> Column:
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', element_at(array({names}), x.kind + 1), x.start, x.end)), ',')")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row: counts of the known forms, their checksum, and all spans as ``kind:start:end``.

    Positions count code points, the end excluded. A null text is empty and
    has no spans; repeated rows each get their own result. ``n_random`` counts
    the spans found by the randomness tests.
    """
    scanned = stored(with_spans(texts(docs)).select("doc_id", "base", "tested"), "scanned")
    scanned = scanned.withColumn("found", all_spans(discovery_limits(scanned)))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return scanned.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("found").alias("spans"), count("random"),
    )


def redact(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mark``; a null text stays null."""
    limits = discovery_limits(stored(with_spans(docs.select("text")).select("tested"), "tested-runs"))
    spans = with_spans(docs.select(F.struct(*docs.columns).alias("row"), "text")).select("row", "text", all_spans(limits).alias("found"))
    cut = F.expr(f"""aggregate(found, struct(0 AS at, '' AS done),
        (a, x) -> struct(greatest(a.at, x.end) AS at, IF(x.start < a.at, a.done, concat(a.done, substring(text, a.at + 1, x.start - a.at), '{mark}')) AS done),
        a -> concat(a.done, substring(text, a.at + 1)))""")
    rewritten = F.when(F.size("found") > 0, cut).otherwise(F.col("text"))
    return spans.select(*[rewritten.alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return find_secrets(read_documents(spark, folder))
