"""Finding credentials in texts with built-in functions only."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closekit.sources.staging import checkpointed

KINDS = ("assign", "access", "hex", "random")

# What is written after a name such as "password" or "api_key"; cloud access keys; long hexadecimal
# numbers; and any unbroken run that could be an encoded key, for the randomness tests.
ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]{24,}", "random": "[A-Za-z0-9+/_-]{20,}"}

# Alphabets of encodings with the pattern of the values they hold, the smallest first.
_ALPHABETS = (
    ("^[0-9a-f]*$", string.digits + "abcdef"),
    ("^[0-9A-F]*$", string.digits + "ABCDEF"),
    ("^[a-z]*$", string.ascii_lowercase),
    ("^[A-Z]*$", string.ascii_uppercase),
    ("^[a-z2-7]*$", string.ascii_lowercase + "234567"),
    ("^[A-Z2-7]*$", string.ascii_uppercase + "234567"),
    ("^[a-z0-9]*$", string.ascii_lowercase + string.digits),
    ("^[A-Z0-9]*$", string.ascii_uppercase + string.digits),
    ("", string.ascii_letters + string.digits),
)

# A change between small letters, capitals and digits, but for the capital that begins a word.
_CHANGE = "[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"


def _matches(text: Column, kind: str) -> Column:
    """Every match of a kind, with the length of the text before it since the match before."""
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, 0)
    gaps = F.split(text, PATTERNS[kind], -1)
    rows = F.zip_with(
        found,
        F.slice(gaps, 1, F.size(found)),
        lambda value, gap: F.struct(F.lit(KINDS.index(kind)).alias("kind"), F.length(gap).alias("gap"), value.alias("value")),
    )
    return F.when(text.rlike(PATTERNS[kind]), F.transform(rows, lambda r, i: F.struct(i.alias("nth"), r["kind"].alias("kind"), r["gap"].alias("gap"), r["value"].alias("value"))))


def _spans(found: DataFrame) -> DataFrame:
    """``doc``, ``kind``, ``start``, ``end``, ``value`` of every match, in code points."""
    each = found.select("doc", F.explode("found").alias("f")).select("doc", "f.*").distinct()
    upto = Window.partitionBy("doc", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(upto).cast("int")
    return each.withColumn("end", end).select("doc", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value")


def _ordinary_signs(docs: DataFrame) -> DataFrame:
    """How the signs of each encoding are spread in ordinary writing, counted over all texts.

    One row per encoding: its ``signs``, the ``rare`` ones that texts use less than an even
    spread would, their ``rare_share``, and the ``mean`` and ``square`` mean of the signs' places.
    """
    # Pieces of bounded length, so that a very long text is never held as one array of signs.
    pieces = docs.where("text IS NOT NULL").select(F.explode(F.regexp_extract_all("text", F.lit("(?s).{1,1000}"), 0)).alias("piece"))
    totals = pieces.select(F.explode(F.split("piece", "")).alias("sign")).groupBy("sign").agg(F.count("*").alias("times"))
    known = totals.where("sign RLIKE '[A-Za-z0-9]'").agg(F.map_from_entries(F.collect_list(F.struct("sign", "times"))).alias("known"))
    encodings = F.array(*(F.struct(F.lit(i).alias("encoding"), F.lit(signs).alias("signs")) for i, (_, signs) in enumerate(_ALPHABETS)))
    each = known.select("known", F.explode(encodings).alias("e")).select("known", "e.*", F.explode(F.split("e.signs", "")).alias("sign"))
    each = each.withColumn("times", F.coalesce(F.try_element_at("known", F.col("sign")), F.lit(0)))
    share = (F.col("times") + 1) / F.sum(F.col("times") + 1).over(Window.partitionBy("encoding"))
    rare = F.col("share") <= 1 / F.length("signs")
    place = _place(F.col("signs"), F.col("sign"))
    return each.withColumn("share", share).groupBy("encoding", "signs").agg(
        F.array_join(F.collect_list(F.when(rare, F.col("sign"))), "").alias("rare"),
        F.sum(F.when(rare, F.col("share")).otherwise(0.0)).alias("rare_share"),
        F.sum(F.col("share") * place).alias("mean"),
        F.sum(F.col("share") * place * place).alias("square"),
    )


def _place(signs: Column, sign: Column) -> Column:
    """The place of a sign in its alphabet, from -0.5 to 0.5."""
    return (F.instr(signs, sign) - F.lit(0.5)) / F.length(signs) - F.lit(0.5)


def _excess(seen: Column, n: Column, usual: Column) -> Column:
    """Minus the logarithm of a bound on the chance that ``seen`` of ``n`` exceed the ``usual`` share so far."""
    share = seen / n
    other = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    return F.when(share > usual, n * (share * F.log(share / usual) + other)).otherwise(0.0)


def _tested(runs: DataFrame, ordinary: DataFrame, changes: DataFrame) -> DataFrame:
    """Three tests of every run's signs, each against two assumptions.

    The encoding is the smallest of ``_ALPHABETS`` that holds the run: hexadecimal,
    letters, base 32 and base 36 in either case, or base 64. The tests look at how evenly
    its signs are used (chi squared), how often they change sides or kind (runs), and how
    they follow each other (serial correlation).

    ``drawn`` is the largest deviation, in standard deviations, from signs drawn evenly.
    ``evidence`` is minus the logarithm of the chance of such a run in ordinary writing:
    the smallest of the three chances times three, which holds however the tests depend
    on each other. Capitals that begin a word are left out there, since names made of
    several words are ordinary. ``n`` counts the signs.
    """
    plain = F.regexp_replace("value", "[+/_-]", "")
    encoding = F.coalesce(*(F.when(F.col("plain").rlike(pattern), F.lit(i)) for i, (pattern, _) in enumerate(_ALPHABETS)))
    coded = runs.withColumn("plain", plain).where(F.length("plain") >= 16).withColumn("encoding", encoding)
    body = F.regexp_replace("plain", "[A-Z](?=[a-z])", "")
    known = coded.withColumn("body", body).join(F.broadcast(ordinary), "encoding").join(F.broadcast(changes))
    n, size = F.length("plain").cast("double"), F.length("signs").cast("double")
    signs = F.split("plain", "")
    add = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)

    def steps(signs: Column) -> Column:
        places = F.transform(signs, lambda c: _place(F.col("signs"), c))
        pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
        return F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places)), pair)

    counts = F.transform(F.array_distinct(signs), lambda c: F.pow(n - F.length(F.replace("plain", c, F.lit(""))), F.lit(2.0)))
    even = (add(counts) * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    sides = add(F.transform(steps(signs), lambda s: F.when((s["a"] > 0) != (s["b"] > 0), 1.0).otherwise(0.0)))
    serial = add(F.transform(steps(signs), lambda s: s["a"] * s["b"])) * 12 / F.sqrt(n - 1)
    drawn = F.greatest(even, F.abs(sides - (n - 1) / 2) / F.sqrt((n - 1) / 4), F.abs(serial))

    m = F.length("body").cast("double")
    rare = m - F.length(F.expr("translate(body, rare, '')"))
    follow = add(F.transform(steps(F.split("body", "")), lambda s: s["a"] * s["b"])) / (m - 1)
    middle = F.pow("mean", F.lit(2.0))
    spread = F.pow("square", F.lit(2.0)) - middle * middle + 2 * middle * (F.col("square") - middle)
    correlated = F.when(follow < middle, F.pow(middle - follow, F.lit(2.0)) * (m - 1) / (2 * spread)).otherwise(0.0)
    evidence = F.greatest(_excess(rare, m, F.col("rare_share")), _excess(F.regexp_count("body", F.lit(_CHANGE)), m, F.col("usual")), correlated)
    return known.select(*runs.columns, n.alias("n"), drawn.alias("drawn"), (evidence - math.log(3)).alias("evidence"))


def credentials(docs: DataFrame, false_share: float = 0.01, limit: float = 3.0) -> DataFrame:
    """Find credentials in whole texts by their form and by their randomness.

    ``docs`` has ``doc_id``, ``text``; other columns are ignored. Returns one row per
    row: ``doc_id`` and ``spans`` (``start``, ``kind``, ``end``), in code points and in
    order of start and then of ``KINDS``, where ``kind`` is the place in ``KINDS``. NULL
    and empty texts have none.

    ``assign``, ``access`` and ``hex`` go by form. All other unbroken runs of 20 signs or
    more go through the tests of ``_tested``. A run is ``random`` if no test is more than
    ``limit`` standard deviations from signs drawn evenly and the tests together tell it
    from ordinary writing, whose habits are counted over all texts. Long runs give the
    tests more to go by than short ones, so each band of lengths has its own threshold:
    among those reported, at most ``false_share`` are expected to be ordinary writing.
    """
    text = F.coalesce("text", F.lit(""))
    empty = F.array().cast("array<struct<nth:int,kind:int,gap:int,value:string>>")
    changes = F.regexp_count(text, F.lit(_CHANGE))
    found = checkpointed(
        docs.select(
            "doc_id",
            F.xxhash64("doc_id", "text").alias("doc"),
            F.concat(*(F.coalesce(_matches(text, k), empty) for k in KINDS)).alias("found"),
            changes.alias("changes"),
            F.length(text).alias("length"),
        )
    )
    spans = checkpointed(_spans(found))
    form = spans.where("kind < 3").where(
        F.when(F.col("kind") == 0, F.length(F.regexp_extract("value", ASSIGN, 1)) >= 6)
        .when(F.col("kind") == 1, F.length("value") >= 20)
        .otherwise(True)
    )
    both = form.unionByName(_random_runs(spans.where("kind = 3"), docs, found, false_share, limit))
    by_doc = both.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    # A random run that a form has found already is no second credential.
    own = F.filter(
        "spans",
        lambda s: (s["kind"] < 3) | ~F.exists("spans", lambda o: (o["kind"] < 3) & (o["start"] < s["end"]) & (s["start"] < o["end"])),
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return found.select("doc_id", "doc").join(by_doc, "doc", "left").select("doc_id", F.coalesce(own, none).alias("spans"))


def _random_runs(runs: DataFrame, docs: DataFrame, found: DataFrame, false_share: float, limit: float) -> DataFrame:
    """The runs that look random and are no ordinary writing, by false-discovery control per length."""
    changes = found.agg(((F.sum("changes") + 1) / (F.sum("length") + 2)).alias("usual"))
    tested = checkpointed(_tested(runs, _ordinary_signs(docs), changes))
    # Evidence in steps, so that the table to be ranked stays small however many runs there are.
    step = F.least(F.floor(F.col("evidence") * 4) / 4, F.lit(700.0))
    graded = tested.withColumn("step", step).withColumn("band", F.floor(F.log2("n")))
    steps = graded.groupBy("band", "step").agg(F.count("*").alias("runs"))
    every = Window.partitionBy("band")
    as_strong = F.sum("runs").over(every.orderBy(F.desc("step")))
    ranked = steps.withColumn("fine", F.exp(-F.col("step")) <= false_share * as_strong / F.sum("runs").over(every))
    least = ranked.where("fine").groupBy("band").agg(F.min("step").alias("least"))
    return graded.join(F.broadcast(least), "band").where((F.col("step") >= F.col("least")) & (F.col("drawn") < limit)).select(runs.columns)
