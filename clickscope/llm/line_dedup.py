"""Lines that repeat an earlier line of the corpus, exactly or with one edited character.

A segment-partition join: if two lines differ by one edit, then of the two
segments that a line is cut into, one is unchanged. Lines are indexed by
length and segment, and probed for their own length and the one below. Groups
of lines that share a segment are compared in pairs while they are small.
Large ones are split again: the changed segment is halved and the lines regroup by
what is then unchanged, until groups are small or one character is left, where
all lines of a group are one edit apart. So a segment shared by very many
lines costs a few more rows for each of them instead of all pairs.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.rows import drop_lines, row_keys, with_decisions
from clickscope.operators.lookup import attach
from clickscope.session import scratch_path

# Larger groups of lines with a common segment are split instead of compared in pairs.
PAIR_GROUP = 12
LAST = (1 << 63) - 1


def within_edits(x: Column, y: Column, edits: int) -> Column:
    """Whether two texts differ by at most ``edits`` inserted, deleted or replaced characters.

    Bit-parallel over a band of 2 * edits + 1 diagonals: for each number of
    edits an integer holds the diagonals reached with them, and a character
    of ``x`` moves all of them on at once.
    """
    band = range(2 * edits + 1)
    a, b = F.filter(F.split(x, ""), lambda c: c != ""), F.filter(F.split(y, ""), lambda c: c != "")
    start = F.struct(a.alias("a"), b.alias("b"))
    reached = F.struct(*(F.lit(sum(1 << (edits + d) for d in range(e + 1))).alias(f"r{e}") for e in range(edits + 1)))

    def advance(pair: Column, r: Column, i: Column) -> Column:
        own = F.get(pair["a"], i)
        same = sum((F.when(own == F.get(pair["b"], i + d - edits), F.lit(1 << d)).otherwise(0) for d in band), F.lit(0))
        moved = [r["r0"].bitwiseAND(same)]
        for e in range(1, edits + 1):
            before = r[f"r{e - 1}"]
            moved.append(r[f"r{e}"].bitwiseAND(same).bitwiseOR(before).bitwiseOR(F.shiftright(before, 1))
                         .bitwiseOR(F.shiftleft(moved[-1], 1)).bitwiseAND(F.lit((1 << len(band)) - 1)))
        return F.struct(*(m.alias(f"r{e}") for e, m in enumerate(moved)))

    def compare(pair: Column) -> Column:
        steps = F.filter(F.sequence(F.lit(0), F.size(pair["a"])), lambda i: i < F.size(pair["a"]))
        last = F.aggregate(steps, reached, lambda r, i: advance(pair, r, i))[f"r{edits}"]
        shift = F.size(pair["b"]) - F.size(pair["a"])
        return (F.abs(shift) <= edits) & (F.getbit(last, F.greatest(F.least(shift, F.lit(edits)) + edits, F.lit(0))) == 1)

    return F.transform(F.array(start), compare)[0]


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line of at least ``min_chars`` characters, without white space at its ends."""
    at = F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line", "raw")
    lines = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("doc"), *row_keys(), at)
    lines = lines.select("doc", "id", "row", "line", F.btrim("raw", F.lit(" \t\r")).alias("text"))
    return lines.where(F.length("text") >= min_chars).withColumn("key", F.xxhash64("text"))


def _part(text: Column, part: Column) -> Column:
    """Group of a line: its first ``head`` and last ``tail`` characters, and the length ``n`` looked for."""
    head, tail = F.left(text, part["head"]), F.right(text, part["tail"])
    return F.struct(F.xxhash64(part["n"], part["head"], part["tail"], head, tail).alias("group"), part.alias("part"))


def _spec(n: Column, head: Column, tail: Column, longer: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), head.cast("int").alias("head"), tail.cast("int").alias("tail"), longer.alias("longer"))


def _halves(part: Column) -> Column:
    """The two ways in which half of the changed characters may turn out unchanged."""
    changed = part["n"] - part["head"] - part["tail"]
    half = F.greatest(F.floor(changed / 2), F.lit(1))
    return F.array(_spec(part["n"], part["head"] + half, part["tail"], part["longer"]),
                   _spec(part["n"], part["head"], part["tail"] + F.greatest(changed - half, F.lit(1)), part["longer"]))


def _shared(parts: DataFrame) -> DataFrame:
    """The rows whose group has another line, with the number of its lines."""
    sizes = parts.groupBy("group").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("part.longer")).alias("indexed"))
    return attach(parts, sizes.where("lines > 1 and indexed > 0").select("group", "lines"), "group", "inner")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _near(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """(key, near): for each line with an earlier one within one edit, the earliest such line."""
    parts = distinct.select("key", "first", F.explode("parts").alias("at")).select("key", "first", "at.*")
    found = _shared(parts)
    wanted = _stored(found, "shared-segments")
    lines = attach(texts, wanted.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.any_value("text").alias("text"))
    groups = _stored(wanted.join(lines, "key"), "segment-groups")
    links = []
    while groups.limit(1).count():
        changed = F.col("part.n") - F.col("part.head") - F.col("part.tail")
        small = groups.where(F.col("lines") <= PAIR_GROUP)
        middle = F.substr("text", F.col("part.head") + 1, F.length("text") - F.col("part.head") - F.col("part.tail"))
        one = small.where("not part.longer").select("group", F.col("key").alias("a"), F.col("first").alias("a_first"), middle.alias("a_text"))
        two = small.select("group", F.col("key").alias("b"), F.col("first").alias("b_first"), middle.alias("b_text"), "part.longer")
        pairs = one.join(two, "group").where("a <> b and (longer or a < b)").where(within_edits(F.col("a_text"), F.col("b_text"), 1))
        later = F.col("a_first") > F.col("b_first")
        links.append(pairs.select(F.when(later, F.col("a")).otherwise(F.col("b")).alias("key"), F.least("a_first", "b_first").alias("near")))

        # With one character left to differ, the lines of a group are all near each other.
        large = groups.where(F.col("lines") > PAIR_GROUP)
        alike = large.where((changed == 0) | (changed == 1) & ~F.col("part.longer"))
        earliest = alike.groupBy("group").agg(F.min("first").alias("near"))
        links.append(attach(alike, earliest, "group", "inner").where("near < first").select("key", "near"))
        split = large.where(changed > 0).select("key", "first", "text", F.explode(_halves(F.col("part"))).alias("part"))
        split = split.select("key", "first", "text", _part(F.col("text"), F.col("part")).alias("at")).select("key", "first", "text", "at.*").distinct()
        groups = _stored(_shared(split), "segment-groups")
    near = links[0] if links else distinct.select("key", F.col("first").alias("near")).limit(0)
    for more in links[1:]:
        near = near.union(more)
    return near.groupBy("key").agg(F.min("near").alias("near"))


def repeats(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """The lines that repeat an earlier line: (doc_id, line, first_doc_id, first_line, edits, id, row).

    Lines are numbered from 0 in each text and ordered by document, then
    number. A line of at least ``min_chars`` characters repeats if an equal
    line stands earlier (edits 0) or if one within one edit first stands
    earlier than its own first copy (edits 1); the earliest such line is
    named. Shorter lines say too little to tell a repeat from chance and are
    left alone, as are null and empty texts. Documents without an id come
    last. Rows equal in id, source and text are one document.
    """
    lines = _lines(docs, min_chars)
    chars = F.length("text")
    # Indexed under its own length, and looked for among lines one character shorter.
    cuts = F.concat(*(_halves(_spec(chars - longer, F.lit(0), F.lit(0), F.lit(bool(longer)))) for longer in (0, 1)))
    stored = _stored(lines.select("doc", "id", "row", "line", "key", F.transform(cuts, lambda p: _part(F.col("text"), p)).alias("parts")), "lines")
    first = F.min(F.struct("doc", "line"))
    distinct = stored.groupBy("key").agg(first.alias("first"), F.any_value("parts").alias("parts"), F.count(F.lit(1)).alias("copies"))
    distinct = _stored(distinct, "distinct-lines")
    near = _near(distinct.select("key", "first", "parts"), lines.select("key", "text"))
    repeated = distinct.select("key", "first", "copies").join(near, "key", "left").where("copies > 1 or near is not null")
    found = attach(stored.select("doc", "id", "row", "line", "key"), repeated.select("key", "first", "near"), "key", "inner")
    exact = F.struct("doc", "line") > F.col("first")
    earlier = F.when(exact, F.least("first", "near")).otherwise(F.col("near"))
    return found.where(exact | F.col("near").isNotNull()).select(
        F.when(F.col("doc") < LAST, F.col("doc")).alias("doc_id"), "line", earlier["doc"].alias("first_doc_id"),
        earlier["line"].alias("first_line"), F.when(earlier == F.col("first"), 0).otherwise(1).alias("edits"), "id", "row")


def without_repeats(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """All documents without the lines that ``repeats`` finds; every column and row stays."""
    removals = repeats(docs, min_chars).groupBy("id", "row").agg(F.collect_set("line").alias("lines"))
    return drop_lines(with_decisions(docs, removals), docs.columns)
