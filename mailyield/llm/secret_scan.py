"""Finds credentials in texts: known shapes, and tokens that look random.

Three shapes are matched by pattern: assignments to a password-like name,
access key ids and long hexadecimal strings. Every other long token goes
through a battery of randomness tests over the alphabet of its inferred
encoding:

* chi-squared uniformity: ordinary text uses few symbols often, so its
  statistic follows a non-central distribution that moves away from the
  uniform one as the token gets longer. The p-value is the chance that
  ordinary text looks as uniform as the token does;
* Wald-Wolfowitz runs of low and high symbols, and the serial correlation of
  neighbouring symbols: a token that fails either is patterned, not random.

A corpus holds very many tokens, so some look random by chance. The p-values
are therefore cut by the Benjamini-Hochberg rule with Storey's estimate of how many
of the tokens are ordinary, separately for each band of token lengths: short
tokens carry weak evidence and may not borrow it from long ones. Everything runs as native expressions; only one p-value limit for each
length band (at most ten) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyield.llm.storage import read_documents

FALSE_DISCOVERY_RATE = 0.01

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"[0-9a-f]{32,}"
#: Tokens long enough to test; they mix at least two of lower case, upper case (past the first letter) and digits.
LONG_TOKEN = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[a-z+/_-]*[A-Z0-9]|[A-Z+/_-]*[a-z0-9]|[0-9+/_-]*[A-Za-z])"
    r"(?![A-Z]?[a-z]+(?![A-Za-z0-9+/_-])|[A-Z]+(?![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{20,}+"
)

#: Symbols of each encoding in order, and the chance that two symbols of ordinary text in it agree.
HEX = ("0123456789abcdef", 0.100)
BASE32 = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.065)
BASE36 = ("0123456789abcdefghijklmnopqrstuvwxyz", 0.065)
BASE64 = ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.060)

#: A random token fails the runs or the serial test with a chance of 1 in 1000 each.
PATTERN_LIMIT = 3.29
#: p-values are compared as whole hundredths of -log10(p), rounded down, up to 10^-40.
STEPS, MOST_STEPS = 100, 4000
#: Half of all ordinary tokens have a p-value over 0.5, which is less surprise than this.
EVEN_CHANCE = 31
LONGEST_BAND = 14
#: Texts are masked in blocks of this many characters.
BLOCK = 4096

SPAN = "struct<start:int,stop:int,kind:int,word:string>"


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` bound to ``value``, which is then computed once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _running(values: str, combined: str) -> str:
    """SQL for the running totals of an array of non-negative integers; ``combined`` merges x and y.

    Each step doubles the number of elements that a total covers, so n elements
    take n log n operations. Appending to an array one by one would take n squared.
    """
    return f"""
        aggregate(transform(sequence(0, 30), k -> shiftleft(1, k)), {values},
                  (totals, d) -> if(d < size(totals),
                                    zip_with(totals, concat(array_repeat(0, d), slice(totals, 1, size(totals) - d)), (x, y) -> {combined}),
                                    totals))"""


def _matches(text: str, pattern: str, kind: int, valid: str = "true") -> str:
    """SQL for the spans of all leftmost non-overlapping matches, as an array of SPAN.

    Spark returns the matched strings but not their places, so the text between
    matches is split off with the same pattern and the lengths are added up.
    ``valid`` is a condition on ``word``; other matches are dropped.
    """
    quoted = _quoted(pattern)
    lengths = "zip_with(hits.words, slice(hits.gaps, 1, size(hits.words)), (word, gap) -> length(gap) + length(word))"
    spans = f"""
        filter(zip_with(hits.words, {_running(lengths, "x + y")},
                        (word, stop) -> named_struct('start', stop - length(word), 'stop', stop, 'kind', {kind}, 'word', word)),
               hit -> exists(array(hit.word), word -> {valid}))"""
    found = f"named_struct('words', regexp_extract_all({text}, {quoted}, 0), 'gaps', split({text}, {quoted}, -1))"
    return f"if(coalesce({text} rlike {quoted}, false), {_let('hits', found, spans)}, cast(array() as array<{SPAN}>))"


def _apart(tokens: str, known: str) -> str:
    """SQL for the spans of ``tokens`` that overlap none of ``known``.

    In order of their starts, a token is apart if all known spans before it have
    stopped and the next one starts after it.
    """
    most = 2**31 - 1
    stops = "transform(spans, s -> if(s.kind < 3, s.stop, 0))"
    starts = f"transform(reverse(spans), s -> if(s.kind < 3, {most} - s.start, 0))"
    around = f"""named_struct('stopped', {_running(stops, "greatest(x, y)")}, 'next', reverse({_running(starts, "greatest(x, y)")}))"""
    apart = f"s.kind = 3 and get(around.stopped, i) <= s.start and {most} - get(around.next, i) >= s.stop"
    kept = _let("spans", f"array_sort(concat({known}, {tokens}))", _let("around", around, f"filter(spans, (s, i) -> {apart})"))
    return f"if(size({known}) = 0 or size({tokens}) = 0, {tokens}, {kept})"


def _known_shapes(text: str) -> str:
    """SQL for the spans of the three known shapes."""
    long_value = f"length(regexp_extract(word, {_quoted(ASSIGNMENT)}, 2)) >= 8"
    return f"concat({_matches(text, ASSIGNMENT, 0, long_value)}, {_matches(text, ACCESS_KEY, 1)}, {_matches(text, HEX_STRING, 2)})"


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable; relative error under 0.3 % for z > 0, and 1 below."""
    density = F.exp(-z * z / 2) / F.sqrt(F.lit(6.283185307179586))
    return F.when(z <= 0, 1.0).otherwise(density / (0.661 * z + 0.339 * F.sqrt(z * z + 5.51)))


def _surprise(word: Column) -> Column:
    """Steps of -log10(p) that ordinary text looks as random as ``word``; 0 if it is patterned."""
    encoding = (
        F.when(word.rlike("^[0-9a-f]+$|^[0-9A-F]+$"), F.struct(F.lower(word).alias("word"), F.lit(HEX[0]).alias("symbols"), F.lit(HEX[1]).alias("agree")))
        .when(word.rlike("^[A-Z2-7]+$"), F.struct(word.alias("word"), F.lit(BASE32[0]).alias("symbols"), F.lit(BASE32[1]).alias("agree")))
        .when(word.rlike("^[0-9a-z]+$|^[0-9A-Z]+$"), F.struct(F.lower(word).alias("word"), F.lit(BASE36[0]).alias("symbols"), F.lit(BASE36[1]).alias("agree")))
        .otherwise(F.struct(F.translate(word, "-_", "+/").alias("word"), F.lit(BASE64[0]).alias("symbols"), F.lit(BASE64[1]).alias("agree")))
    )

    def tests(e: Column) -> Column:
        n = F.length(e["word"]).cast("double")
        size = F.length(e["symbols"]).cast("double")
        letters = F.filter(F.split(e["word"], ""), lambda c: c != "")
        squares = F.aggregate(
            F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.pow(F.length(e["word"]) - F.length(F.replace(e["word"], c)), F.lit(2.0))
        )
        uniformity = size / n * squares - n
        shift = n * (size * e["agree"] - 1)
        p = _upper_tail((size - 1 + shift - uniformity) / F.sqrt(2 * (size - 1 + 2 * shift)))
        places = F.transform(letters, lambda c: (F.instr(e["symbols"], c) - 0.5) / size - 0.5)
        pairs = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        # Uniform places have variance 1/12, and neighbours fall on either side of the middle half of the time.
        serial = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x["a"] * x["b"]) * 12 / F.sqrt(n - 1)
        changes = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.when((x["a"] < 0) != (x["b"] < 0), 1.0).otherwise(0.0))
        runs = (2 * changes - (n - 1)) / F.sqrt(n - 1)
        steps = F.least(F.lit(MOST_STEPS), F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) * STEPS)).cast("int")
        return F.when((F.abs(serial) > PATTERN_LIMIT) | (F.abs(runs) > PATTERN_LIMIT), 0).otherwise(steps)

    return F.get(F.transform(F.array(encoding), tests), F.lit(0))


def _length_band(word: Column) -> Column:
    """Tokens whose lengths share a power of the square root of two are judged together."""
    return F.least(F.lit(LONGEST_BAND), F.floor(F.log2(F.length(word)) * 2) - 8).cast("int")


def _long_tokens(text: str) -> Column:
    return F.expr(_matches(text, LONG_TOKEN, 3))


def randomness_limits(docs: DataFrame, text_col: str = "text", rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """For each length band, the least surprise at which at most ``rate`` of the tokens found are ordinary text.

    Counts cover every long token of the corpus. They are combined per step of
    surprise before the shuffle, so the table behind the rule stays small.
    """
    tested = (
        docs.select(F.explode(_long_tokens(f"`{text_col}`")).alias("token"))
        .select(_length_band(F.col("token.word")).alias("band"), _surprise(F.col("token.word")).alias("surprise"))
        .groupBy("band", "surprise")
        .agg(F.count(F.lit(1)).alias("tokens"))
    )
    at_least = Window.partitionBy("band").orderBy(F.desc("surprise"))
    plain = F.when(F.col("surprise") < EVEN_CHANCE, F.col("tokens")).otherwise(0)
    ranked = tested.withColumn("found", F.sum("tokens").over(at_least)).withColumn("ordinary", 2 * (1 + F.sum(plain).over(Window.partitionBy("band"))))
    kept = ranked.where((F.col("surprise") > 0) & (F.pow(F.lit(10.0), -F.col("surprise") / STEPS) * F.col("ordinary") <= rate * F.col("found")))
    return {row["band"]: row["least"] for row in kept.groupBy("band").agg(F.min("surprise").alias("least")).collect()}


def scan_secrets(docs: DataFrame, text_col: str = "text", rate: float = FALSE_DISCOVERY_RATE, into: str = "secrets") -> DataFrame:
    """``docs`` with a column ``into``: array of (start, stop, kind), ordered by start, then kind.

    Places count code points and ``stop`` is exclusive; ``kind`` indexes
    ``KINDS``. Random tokens that overlap a known shape are not repeated. NULL
    and empty texts have an empty array. An existing column of that name is
    replaced; all other columns stay.
    """
    limits = randomness_limits(docs, text_col, rate)
    text = f"`{text_col}`"
    found = docs.withColumn("_known", F.expr(_known_shapes(text)))
    spans = F.col("_known")
    if limits:
        limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
        unexpected = lambda t: _surprise(t["word"]) >= limit[_length_band(t["word"])]
        found = found.withColumn("_long", _long_tokens(text)).withColumn("_random", F.filter(F.expr(_apart("_long", "_known")), unexpected))
        spans = F.concat("_known", "_random")
    bare = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop")))
    return found.withColumn(into, F.array_sort(bare)).drop("_known", "_long", "_random")


def _without_spans(text: str, spans: str, mask: str) -> str:
    """SQL for ``text`` with each span replaced by ``mask``; overlapping spans share one.

    The text between spans is taken from blocks of the text, because finding a
    place in a string means walking to it from the start.
    """
    size = BLOCK
    before = _running("concat(array(0), transform(spans, s -> s.stop))", "greatest(x, y)")
    gaps = f"""
        filter(zip_with({before}, concat(transform(spans, s -> s.start), array(length({text}))), (start, stop) -> named_struct('start', start, 'stop', stop)),
               gap -> gap.start <= gap.stop)"""
    piece = f"substring(get(blocks, b), greatest(gap.start - b * {size}, 0) + 1, gap.stop - greatest(gap.start, b * {size}))"
    between = f"array_join(transform(sequence(gap.start div {size}, gap.stop div {size}), b -> coalesce({piece}, '')), '')"
    blocks = f"regexp_extract_all({text}, '(?s).{{1,{size}}}', 0)"
    joined = _let("blocks", blocks, f"array_join(transform({_let('spans', spans, gaps)}, gap -> {between}), '{mask}')")
    return f"if(size({spans}) = 0, {text}, {joined})"


def redact_secrets(docs: DataFrame, text_col: str = "text", rate: float = FALSE_DISCOVERY_RATE, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; overlapping secrets share one mask."""
    masked = F.expr(_without_spans(f"`{text_col}`", "_found_secrets", mask))
    return scan_secrets(docs, text_col, rate, "_found_secrets").withColumn(text_col, masked).drop("_found_secrets")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per known shape and all places as text."""
    found = scan_secrets(read_documents(spark, data_dir).select("doc_id", "text"))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    label = lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(F.array_join(F.transform(known, label), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", label), ",").alias("spans"),
        count(3).alias("n_random"),
    )
