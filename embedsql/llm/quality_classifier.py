"""Classify documents by their words and by what else their site publishes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.llm.arrays import map_slices, store

#: Labelled documents used for training, at most.
TRAINING_DOCUMENTS = 20_000
#: Documents of the usual mix added to those of each feature, so that rare ones weigh less.
SHRINKAGE = 3.0
#: Weights tried as the limit between clean and bad; features below the least are left out.
LIMITS = np.arange(1.5, 6.0, 0.1)
#: Log odds by which a text changes for each unit of weight beyond its limit.
SLOPE = 3.0
#: Feature of texts that say a word RUN times in a row.
REPEATS, RUN = 1, 5
#: Documents that a site's parent counts for in the site's own rate.
PRIOR_WEIGHT = 20.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs: each word, its first five letters, its
    shape, and REPEATS."""
    split = pc.split_pattern_regex(texts, r"[ \t-\r]+")
    coded = pc.dictionary_encode(split.flatten())
    words = coded.dictionary
    plain = pc.utf8_trim(pc.utf8_lower(words), ".,;:!?\"'()")
    shape = pc.replace_substring_regex(pc.replace_substring_regex(words, r"\p{Lu}+", "A"), r"\p{Ll}+", "a")
    sets = [plain, pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, 5), "", "*"), shape]
    hashed = [pd.util.hash_array(np.array(x.to_pylist(), object), categorize=False).view(np.int64) for x in sets]
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    pairs = pd.DataFrame({"text": text, "word": coded.indices.to_numpy()}).drop_duplicates()
    word = coded.indices.to_numpy()
    full = np.array(words.to_pylist(), object)[word] != "" if len(word) else np.zeros(0, bool)
    text, word = text[full], word[full]
    new = np.r_[True, (word[1:] != word[:-1]) | (text[1:] != text[:-1])][: len(word)]
    begin = np.flatnonzero(new)
    again = np.unique(text[begin[np.diff(np.r_[begin, len(word)]) >= RUN]])
    return np.r_[np.tile(pairs["text"], 3), again], np.concatenate([*(h[pairs["word"]] for h in hashed), np.full(len(again), REPEATS)])


def heaviest(texts: pa.Array, marks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The largest weight among the features of each text, 0 without any."""
    out = np.zeros(len(texts))
    if len(marks):
        text, feature = features(texts)
        at = np.minimum(np.searchsorted(marks, feature), len(marks) - 1)
        hit = marks[at] == feature
        np.maximum.at(out, text[hit], weights[at[hit]])
    return out


def limits(tested: pd.DataFrame) -> dict[str | None, float]:
    """The limit with the fewest errors for each language, and for all under
    None. The errors of all count as PRIOR_WEIGHT documents of each language."""
    wrong = (tested["weight"].to_numpy()[:, None] >= LIMITS) != tested["bad"].to_numpy(bool)[:, None]
    everywhere = wrong.mean(axis=0) if len(tested) else np.zeros(len(LIMITS))
    best = lambda errors: float(LIMITS[np.isclose(errors, errors.min())].mean())
    own = {k: best(wrong[at].sum(axis=0) + PRIOR_WEIGHT * everywhere) for k, at in tested.groupby("lang").indices.items()}
    return {None: best(everywhere)} | own


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, dict[str | None, float], float]:
    """Features that mark toxic or low-quality documents, sorted, their
    weights, the limit for each language, and the log odds of a bad document.

    Learns from at most TRAINING_DOCUMENTS labelled documents. The limits are
    chosen on one half of them with weights learnt from the other half."""
    kinds = {"toxic": F.coalesce("toxic", F.lit(0)) == 1, "low": F.coalesce("quality", F.lit(1)) == 0}
    labels = labels.filter("doc_id is not null").groupBy("doc_id").agg(*(F.max(c.cast("long")).alias(k) for k, c in kinds.items()))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    labels = labels.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("lang"))
    sample = texts.join(F.broadcast(labels), "doc_id")
    names = ["n", "toxic", "low", "bad", "half_n", "half_toxic", "half_low"]

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, feature = features(batch.column("text"))
        toxic, low, half = (batch.column(c).to_numpy() for c in ("toxic", "low", "half"))
        values = np.stack([np.ones_like(half), toxic, low, toxic | low, half, toxic * half, low * half], axis=1)
        pairs = pd.DataFrame({"text": text, "feature": feature}).drop_duplicates()
        found = pd.DataFrame(values[pairs["text"]], columns=names).groupby(pairs["feature"].to_numpy()).sum()
        rows = [np.r_[0, found.index], *(np.r_[values[:, i].sum(), found[c]] for i, c in enumerate(names))]
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in rows], ["feature", *names])

    schema = ", ".join(f"{c} long" for c in ["feature", *names])
    counts = store(map_slices(sample, count, schema).groupBy("feature").agg(*(F.sum(c).alias(c) for c in names)))
    total = counts.filter("feature = 0").first()
    if total is None or not 0 < total["bad"] < total["n"]:
        return np.zeros(0, np.int64), np.zeros(0), {None: float(LIMITS[0])}, -6.0

    def weight(part: str):
        out = [F.lit(0.0)]
        for kind in kinds:
            bad, n = total[part + kind], total[f"{part}n"]
            if 0 < bad < n:
                rate, own = bad / n, F.col(part + kind)
                odds = (own + SHRINKAGE * rate) / (F.col(f"{part}n") - own + SHRINKAGE * (1 - rate))
                out.append(F.log(odds) - float(np.log(rate / (1 - rate))))
        return F.greatest(*out, F.lit(0.0))

    marks = counts.filter("feature <> 0").select("feature", weight("").alias("whole"), weight("half_").alias("half"))
    marks = marks.filter(F.greatest("whole", "half") >= float(LIMITS[0])).orderBy("feature").toArrow()
    feature, whole, half = (marks.column(i).to_numpy() for i in range(3))

    def test(batch: pa.RecordBatch) -> pa.RecordBatch:
        bad = pc.bit_wise_or(batch.column("toxic"), batch.column("low"))
        weights = pa.array(heaviest(batch.column("text"), feature, half))
        return pa.RecordBatch.from_arrays([batch.column("lang"), bad, weights], ["lang", "bad", "weight"])

    tested = map_slices(sample.filter("half = 0"), test, "lang string, bad long, weight double").toPandas()
    rate = total["bad"] / total["n"]
    return feature, whole, limits(tested), float(np.log(rate / (1 - rate)))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is bad, and kept where it is under 0.5.

    Evidence of the text is combined with the rate of bad documents of its
    host (source) and of its section there (language). Rates of small sites
    shrink towards the level above: section to host, host to all. Null hosts
    and sections are groups of their own. Null and empty texts have no
    evidence; without labels of both kinds all documents are kept. Repeated
    rows are judged alike; other columns are left out.
    """
    marks, weights, limit, prior = learn(docs, labels)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = np.array([limit.get(x, limit[None]) for x in batch.column("section").to_pylist()])
        evidence = SLOPE * (heaviest(batch.column("text"), marks, weights) - own) - prior if len(marks) else np.full(batch.num_rows, -4.0)
        columns = [batch.column(c) for c in ("doc_id", "host", "section")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(evidence)], ["doc_id", "host", "section", "evidence"])

    keys = {"host": F.coalesce("source", F.lit("")), "section": F.coalesce("lang", F.lit(""))}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *(c.alias(k) for k, c in keys.items()))
    seen = store(map_slices(texts, run, "doc_id long, host string, section string, evidence double"))
    odds = lambda p: F.log(p / (1 - p))
    chance = lambda x: 1 / (1 + F.exp(-x))
    sections = seen.groupBy("host", "section").agg(
        F.sum(chance(F.col("evidence") + prior)).alias("bad"), F.count("*").alias("n")
    )
    hosts = sections.groupBy("host").agg(F.sum("bad").alias("host_bad"), F.sum("n").alias("host_n"))
    everywhere = 1 / (1 + np.exp(-prior))
    host_rate = (F.col("host_bad") + PRIOR_WEIGHT * everywhere) / (F.col("host_n") + PRIOR_WEIGHT)
    rate = (F.col("bad") + PRIOR_WEIGHT * host_rate) / (F.col("n") + PRIOR_WEIGHT)
    sites = sections.join(hosts, "host").select("host", "section", rate.alias("site_rate"))
    p = chance(F.col("evidence") + odds(F.col("site_rate")))
    return seen.join(sites, ["host", "section"]).select("doc_id", "host", "section", "site_rate", p.alias("p_bad"), (p < 0.5).alias("kept"))


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns.

    Rows without a doc_id all stay. Rows that share a doc_id are one document,
    which goes if one of its texts is rejected.
    """
    dropped = classify(docs, labels).filter("not kept").select("doc_id").distinct()
    # Sorted whatever its size, so that the disk used grows with the documents.
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti")


def run_classify(spark, tables_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return classify(read("documents"), read("labels"))
