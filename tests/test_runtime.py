"""Results that several steps reuse."""

from __future__ import annotations

from embedsql.runtime import materialize


def test_stored_results_claim_no_partitioning(spark):
    parts = [spark.range(9).repartition(n, "id") for n in (3, 5)]
    stored = materialize(parts[0].union(parts[1]))
    assert stored.count() == 18
    assert "UnknownPartitioning" in stored._jdf.queryExecution().executedPlan().outputPartitioning().toString()
    assert stored.inputFiles()
