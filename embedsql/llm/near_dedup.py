"""Near duplicates by weighted min-wise signatures made with darts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.llm.arrays import documents, map_slices, mixed, store, word_hashes
from embedsql.operators.components import connected_components

SHINGLE = 5
BANDS, ROWS = 30, 5
DARTS = BANDS * ROWS
SIMILARITY = 0.8
#: Estimated similarity from which a pair is compared exactly: four standard
#: errors of the estimate below SIMILARITY.
LIKELY = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / DARTS)
FIRST_SPAN = 2.0**-12
#: Texts are searched for similar ones by size, in steps of this logarithm.
SIZE_STEP = 0.05


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words and the text of each; a shorter text
    is one run. The n-th copy of a run in a text has a hash of its own, so a
    run weighs as often as it occurs."""
    words, starts = word_hashes(texts)
    sizes = np.diff(starts)
    number = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), number)
    first = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number) + starts[text]
    code = np.zeros(len(text), np.uint64)
    for j in range(SHINGLE):
        inside = first + j < starts[text + 1]
        at = np.minimum(first + j, max(len(words) - 1, 0))
        code = mixed(code * np.uint64(3) + np.where(inside, words[at], np.uint64(j)) if len(words) else code)
    order = np.lexsort((code, text))
    code, text = code[order], text[order]
    new = np.r_[True, (code[1:] != code[:-1]) | (text[1:] != text[:-1])][: len(code)]
    begin = np.flatnonzero(new)
    copy = np.arange(len(code)) - np.repeat(begin, np.diff(np.r_[begin, len(code)]))
    return mixed(code + copy.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)), text


def signatures(texts: pa.Array) -> np.ndarray:
    """DARTS coordinates per text, each the element whose dart hit it first.

    Every element throws its darts at random times, the same ones in every
    text. Time goes on in spans that double, until all coordinates are hit;
    so long texts need few darts of each element and short ones more.
    """
    element, text = shingles(texts)
    best = np.zeros((len(texts), DARTS), np.uint64)
    open_texts = np.zeros(len(texts), bool)
    open_texts[text] = True
    span, level = FIRST_SPAN, 1
    while open_texts.any():
        own = open_texts[text]
        element, text = element[own], text[own]
        seed = mixed(element + np.uint64(level * 0x6A09E667F3BCC9 % (1 << 64)))
        mean = DARTS * span
        n = np.arange(int(mean + 12 * math.sqrt(mean) + 12))
        chance = np.cumsum(np.exp(n * math.log(mean) - mean - np.array([math.lgamma(i + 1) for i in n])))
        darts = np.searchsorted(chance[:-1], (seed >> np.uint64(11)) / 2.0**53)
        thrown = np.repeat(np.arange(len(seed)), darts)
        turn = np.arange(len(thrown)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mixed(mixed(seed[thrown] + (turn + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        place = text[thrown] * DARTS + (dart >> np.uint64(40)).astype(np.int64) % DARTS
        late_first = np.argsort(dart & np.uint64(0xFFFFFFFFFF))[::-1]  # the earliest is written last
        hits = np.zeros(best.size, np.uint64)
        hits[place[late_first]] = element[thrown[late_first]] | np.uint64(1)
        free = best.ravel() == 0
        best.ravel()[free] = hits[free]
        open_texts &= (best == 0).any(axis=1)
        span, level = span * (1 if level == 1 else 2), level + 1
    return best


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, the signature as 32-bit coordinates, and one hash per band."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        best = signatures(batch.column("text"))
        bands = np.zeros((len(best), BANDS), np.uint64)
        for r in range(ROWS):
            bands = mixed(bands * np.uint64(5) + best[:, r::ROWS])
        bands = mixed(bands + np.arange(BANDS, dtype=np.uint64))
        coordinates = (best >> np.uint64(16)).astype(np.uint32).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
            for x in (coordinates, bands.astype(np.int64))
        ]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "signature", "bands"])

    return map_slices(documents(docs), run, "doc_id long, signature array<int>, bands array<long>")


def shingle_lists(docs: DataFrame) -> DataFrame:
    """doc_id and the hashes of all its shingles."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        element, text = shingles(batch.column("text"))
        ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(element.view(np.int64)))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "shingles"])

    return map_slices(documents(docs), run, "doc_id long, shingles array<long>")


def similar(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose exact weighted Jaccard similarity is 0.8 or more.
    Only texts that occur in a pair are read again."""
    named = store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return similar_lists(store(shingle_lists(docs.join(named, "doc_id", "left_semi"))), pairs)


def similar_lists(lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose lists of shingles are similar."""
    left = lists.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = lists.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    close = shared >= SIMILARITY * (F.size("x") + F.size("y") - shared)
    return pairs.join(left, "a").join(right, "b").filter(close).select("a", "b")


def remaining_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs (a, b) of similar nodes in different classes; ``members`` has
    node and class_id.

    Two similar texts share their rarest common shingle early: in the order of
    rarity it stands in the first ninth of the smaller one and in the first
    fifth of the larger one. Pages made from one template but not similar
    enough have more shingles of their own than a ninth, so they do not meet
    in those of the template. Texts meet only others of a size that allows them
    to be similar. Nodes of one class meet others as one list.
    """
    lists = store(shingle_lists(docs.join(members.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")))
    each = lists.select("doc_id", F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    common = each.join(often, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    sized = lists.select("doc_id", F.size("shingles").alias("size")).join(common, "doc_id")
    # Shingles of no other text come first; ``left`` counts those from a place on.
    first = F.greatest(F.floor(F.col("size") / 5).cast("int") + 1 - F.col("size") + F.size("common"), F.lit(0))
    early = sized.select("doc_id", "size", F.size("common").alias("shared"), F.posexplode(F.slice("common", 1, first)).alias("at", "x"))
    early = early.select(F.col("doc_id").alias("node"), F.col("x.shingle").alias("shingle"), "size", (F.col("shared") - F.col("at")).alias("left"))
    early = store(early.join(members, "node"))
    text = F.struct("node", "size", "left")
    group = lambda rows, name: rows.groupBy("shingle", "step", F.col("class_id").alias(f"{name}_class")).agg(F.collect_list(text).alias(name))
    step = lambda size: F.floor(F.log(size) / SIZE_STEP)
    # The smaller text has four fifths of the larger one at least, and no more
    # than leaves enough to share with what is left of that one.
    most = F.least(F.col("size"), F.col("left") * 9 / 4 - F.col("size"))
    fitting = early.filter(most >= 0.79 * F.col("size")).withColumn("step", F.explode(F.sequence(step(0.79 * F.col("size")), step(most))))
    small, large = group(early.filter("9 * (size - left) <= size").withColumn("step", step(F.col("size"))), "x"), group(fitting, "y")
    fits = lambda x, y: (x["size"] <= y["size"]) & (9 * F.least(x["left"], y["left"]) >= 4 * (x["size"] + y["size"]))
    pair = lambda x, y: F.struct(F.greatest(x["node"], y["node"]).alias("a"), F.least(x["node"], y["node"]).alias("b"))
    found = F.flatten(F.transform("x", lambda x: F.transform(F.filter("y", lambda y: fits(x, y)), lambda y: pair(x, y))))
    met = small.join(large, ["shingle", "step"]).filter("x_class <> y_class").select(F.explode(found).alias("pair"))
    pairs = met.select("pair.*").distinct()
    return similar_lists(lists, pairs)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of each document: class_id is the smallest doc_id that links of
    a weighted Jaccard similarity of 0.8 or more lead to.

    Rows of one signature are one node. In each band, nodes are compared with
    three of them, never all with all: two that differ from band to band, so
    that each node of a large group meets many others, and the one that meets
    most nodes over all bands, as the text does that others were made from.
    Signatures pick the
    likely pairs, their shingles decide. Where a group of four or more still
    has several classes, the links between them are searched by rare shingles.
    Null and empty texts are alike and
    form one class; repeated rows give one row each; other columns are left
    out.
    """
    signed = store(sign(docs).withColumn("code", F.xxhash64("signature")))
    nodes = store(signed.groupBy("code").agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("bands").alias("bands")))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = store(banded.join(banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1"), "band"))
    central = shared.groupBy("node").agg(F.sum("size").alias("met"))
    order = F.struct(F.xxhash64("band", "node"), "node")
    ends = shared.join(central, "node").groupBy("band").agg(
        F.min(order)["node"].alias("low"),
        F.max(order)["node"].alias("high"),
        F.max(F.struct("met", "node"))["node"].alias("center"),
        F.count("*").alias("size"),
    )
    ends = store(ends.filter("low <> high"))
    pairs = (
        shared.drop("size")
        .join(ends, "band")
        .select("node", F.explode(F.array("low", "high", "center")).alias("other"))
        .filter("node <> other")
        .select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b"))
        .distinct()
    )
    left = nodes.select(F.col("node").alias("a"), F.col("signature").alias("x"))
    right = nodes.select(F.col("node").alias("b"), F.col("signature").alias("y"))
    same = F.aggregate(F.zip_with("x", "y", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, e: n + e)
    likely = pairs.join(left, "a").join(right, "b").filter(same >= LIKELY * DARTS).select("a", "b")
    classes = connected_components(similar(docs, store(likely)))
    named = (
        nodes.select("code", "node")
        .join(classes, "node", "left")
        .select("code", "node", F.coalesce("component", "node").alias("class_id"))
    )
    large = store(shared.drop("size").join(ends.filter("size > 3").select("band"), "band").join(named, "node").select("band", "node", "class_id"))
    mixed_bands = large.groupBy("band").agg(F.min("class_id").alias("x"), F.max("class_id").alias("y")).filter("x <> y")
    members = store(large.join(mixed_bands, "band", "left_semi").select("node", "class_id").distinct())
    if not members.isEmpty():
        links = remaining_links(docs, members)
        for end in ("a", "b"):
            links = links.join(members.select(F.col("node").alias(end), F.col("class_id").alias(f"class_{end}")), end)
        joined = connected_components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
        joined = joined.withColumnRenamed("node", "class_id")
        named = named.join(joined, "class_id", "left").select("code", F.coalesce("component", "class_id").alias("class_id"))
    named = named.select("code", "class_id")
    return signed.select("doc_id", "code").join(named, "code").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that name their class, with all their columns.

    Rows without a doc_id cannot name a class and all stay. Rows that share a
    doc_id are one document, which stays if one of its texts does.
    """
    named = docs.filter("doc_id is not null")
    kept = near_duplicates(named).filter("doc_id = class_id").select("doc_id").distinct()
    return named.join(kept, "doc_id", "left_semi").unionByName(docs.filter("doc_id is null"))


def run_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
