"""Personal data in texts: what its form gives away, and what only its surroundings do.

E-mail addresses, network addresses, card and phone numbers in their usual form
are found by pattern. They are the seeds of a search for others: the words
before them ("my number is") are contexts, and a context that mostly introduces
one kind of seed vouches for other numbers that it introduces. Numbers vouched
for count as seeds of the next round, and are then found wherever they stand.

Everything is done by built-in functions. Each text is read once; later steps
work on the table of finds, which holds no other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.rows import DECISION_BYTES
from clickscope.operators.lookup import attach
from clickscope.session import store

# What each kind looks like. A match can only begin where the characters before
# could not belong to it, or where the last match ended: the same finds as
# without this rule, but a long run of characters is read once only.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMS)
# What may be personal data if its context says so: written-out e-mail
# addresses, colon-separated addresses, and numbers of 7 to 19 digits.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+){1,5}+",
    "ip": r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+(?![0-9A-Fa-f:])",
    "number": r"(?<![0-9])[0-9](?:[ ()./-]{0,2}+[0-9]){6,18}+(?![0-9])",
}
# Characters of text before a find in which its context is looked for.
REACH = 60
ROUNDS = 3
# A context vouches for a kind if this share of what it introduces is of that kind, one more counted as not,
CONFIDENT = 0.75
# and if it introduces so many different seeds.
SEEDS = 3


def _with_context(gap: Column, value: Column, label: str) -> Column:
    """A match with the length of the text since the last match and the two words before it."""
    words = F.array_remove(F.split(F.lower(F.right(gap, F.lit(REACH))), r"[^\p{L}]+"), "")
    before = F.slice(F.concat(F.array(F.lit(""), F.lit("")), words), -2, 2)
    return F.struct(F.lit(label).alias("label"), F.length(gap).alias("gap"), value.alias("value"), before.alias("before"))


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others sum to a multiple of ten."""
    def value(k):
        digit = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int")
        return F.when(k % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, k: total + value(k)) % 10 == 0


def _holds(label: Column, value: Column, digits: Column) -> Column:
    """Whether a match of a form is what it looks like: numbers in range, digits in number, check digit right."""
    n = F.length(digits)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return (F.when(label == "email", True).when(label == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when((label == "card") & n.between(14, 19), _passes_luhn(digits)).when(label == "phone", n.between(10, 15)).otherwise(False))


def matches(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` numbered by ``_row``, and everything in their texts that is or might be personal data.

    The second table has ``_row, start, end, value, id, before`` (the two words
    before), ``kind`` (null unless the form alone tells it) and ``may_be`` (the
    kinds that a context can make of it).
    """
    forms = {**FORMS, **{f"loose {name}": form for name, form in LOOSE.items()}}
    found = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text")).select(
        "*", *(F.regexp_extract_all("text", F.lit(form), F.lit(0)).alias(name) for name, form in forms.items()))
    each = [F.when(F.size(F.col(f"`{name}`")) > 0, F.zip_with(F.split("text", form, -1), F.col(f"`{name}`"), lambda gap, value: _with_context(gap, value, name)))
            .otherwise(F.array()) for name, form in forms.items()]
    rows = store(found.select("_row", "key", F.concat(*each).alias("found")), "personal-data")
    listed = rows.select("_row", F.posexplode("found").alias("place", "m")).select("_row", "place", "m.*").where(F.col("value").isNotNull())
    reached = Window.partitionBy("_row", "label").orderBy("place")
    digits = F.regexp_replace("value", "[^0-9]", "")
    placed = listed.select("*", F.sum(F.col("gap") + F.length("value")).over(reached).cast("int").alias("end"), digits.alias("digits"))
    may_be = (F.when(F.col("label") == "loose email", F.array(F.lit("email"))).when(F.col("label") == "loose ip", F.array(F.lit("ip")))
              .when((F.col("label") == "loose number") & (F.length("digits") < 12), F.array(F.lit("phone")))
              .when((F.col("label") == "loose number") & (F.length("digits") < 16), F.array(F.lit("card"), F.lit("phone")))
              .when(F.col("label") == "loose number", F.array(F.lit("card"))))
    kind = F.when(_holds(F.col("label"), F.col("value"), F.col("digits")), F.col("label"))
    # However a number is written, its digits are the same.
    same = F.when(F.col("label").isin("card", "phone", "loose number"), F.col("digits")).otherwise(F.lower("value"))
    told = placed.select("_row", (F.col("end") - F.length("value")).alias("start"), "end", "value", same.alias("id"), "before",
                         kind.alias("kind"), may_be.alias("may_be"))
    return rows, store(told.where("kind is not null or may_be is not null"), "personal-data-matches")


def learn(found: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """What contexts say about the finds of ``matches``: ``context, kind, score, seeds`` and ``id, kind, score``.

    A context is the last word or the last two words before a find. Its score
    for a kind is the mean score of the different things it introduces, one
    more with score 0 counted among them. Seeds have score 1, others that of
    their best context. Contexts below ``CONFIDENT`` or with fewer than
    ``SEEDS`` different seeds say nothing.
    """
    last = F.element_at("before", -1)
    contexts = F.array(last, F.when(F.element_at("before", 1) != "", F.array_join("before", " ")))
    edges = found.select("id", "kind", "may_be", F.explode(contexts).alias("context")).where("context <> ''")
    edges = store(edges.groupBy("context", "id").agg(F.max("may_be").alias("may_be")), "context-edges")
    introduced = edges.groupBy("context").agg(F.count(F.lit(1)).alias("n"))
    seeds = store(found.where("kind is not null").select("id", "kind", F.lit(1.0).alias("score")).distinct(), "seeds")
    known = seeds
    for _ in range(rounds):
        votes = edges.join(known, "id").groupBy("context", "kind").agg(F.sum("score").alias("votes"), F.count_if(F.col("score") == 1).alias("seeds"))
        said = votes.where(F.col("seeds") >= SEEDS).join(introduced, "context").select(
            "context", "kind", (F.col("votes") / (F.col("n") + 1)).alias("score"), "seeds").where(F.col("score") >= CONFIDENT)
        said = store(said, "contexts")
        heard = edges.where("may_be is not null").join(said, "context").where(F.array_contains("may_be", F.col("kind")))
        fresh = heard.groupBy("id", "kind").agg(F.max("score").alias("score"))
        known = store(seeds.union(fresh).groupBy("id", "kind").agg(F.max("score").alias("score")), "known")
    return said, known


def find(docs: DataFrame, key: str = "doc_id", rounds: int = ROUNDS) -> DataFrame:
    """``key, base, added``: the personal data in the ``text`` of every row of ``docs``.

    Both are arrays of (start, rank, end, kind, value, score) by start, in
    characters, ``end`` exclusive; ``rank`` is the kind's place in ``KINDS``.
    ``base`` has what the usual forms show, ``added`` what contexts revealed,
    never overlapping the former. A null text has no finds; repeated rows and
    keys are searched each for itself.
    """
    rows, found = matches(docs, key)
    _, known = learn(found, rounds)
    best = known.groupBy("id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "kind"))).alias("known"))
    loose = attach(found.where("kind is null"), best, "id", "inner", limit_bytes=DECISION_BYTES)
    fitting = F.filter("known", lambda k: F.array_contains("may_be", k["kind"]))
    loose = loose.select("_row", "start", "end", "value", F.get(fitting, F.lit(0)).alias("k")).where("k is not null").select(
        "_row", "start", "end", "value", F.col("k.kind").alias("kind"), (-F.col("k.s")).alias("score"), F.lit(True).alias("added"))
    base = found.where("kind is not null").select("_row", "start", "end", "value", "kind", F.lit(1.0).alias("score"), F.lit(False).alias("added"))
    by_start = Window.partitionBy("_row").orderBy("start", "added")
    before = F.max(F.when(~F.col("added"), F.col("end"))).over(by_start)
    after = F.min(F.when(~F.col("added"), F.col("start"))).over(Window.partitionBy("_row").orderBy(F.desc("start"), F.desc("added")))
    free = (F.coalesce("before", F.lit(0)) <= F.col("start")) & F.coalesce(F.col("after") >= F.col("end"), F.lit(True))
    spans = base.union(loose).select("*", before.alias("before"), after.alias("after")).where(~F.col("added") | free)
    span = F.struct("start", F.array_position(F.lit(KINDS), F.col("kind")).cast("int").alias("rank"), "end", "kind", "value", "score")
    per_row = spans.groupBy("_row").agg(F.sort_array(F.collect_list(F.when(~F.col("added"), span))).alias("base"),
                                        F.sort_array(F.collect_list(F.when(F.col("added"), span))).alias("added"))
    none = F.array().cast(per_row.schema["base"].dataType)
    return rows.select("_row", "key").join(per_row, "_row", "left").select(
        F.col("key").alias(key), F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
