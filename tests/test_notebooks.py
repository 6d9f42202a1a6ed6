"""Review runners store every report; each stored report equals the standalone query."""

import pytest
from conftest import SF

from carelens.plans import codes, matching, notebooks


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("runner,module,names", [
    (notebooks.code_coverage_review, codes,
     ["code_inventory", "excluded_code_volume", "supply_code_confidence", "mobility_code_breakdown",
      "code_expansion_impact", "code_priorities"]),
    (notebooks.match_rate_validation, matching,
     ["order_extract", "claim_extract", "match_summary", "match_windows", "facility_match_rates",
      "latency_distribution"]),
])
def test_stored_reports_equal_standalone_queries(spark, tmp_path, runner, module, names):
    index = {r.report: r for r in runner(spark, SF, output_dir=str(tmp_path)).collect()}
    assert set(index) == set(names)
    for name in names:
        stored = spark.read.parquet(index[name].path)
        assert index[name].rows == stored.count()
        assert rows(stored) == rows(getattr(module, name)(spark, SF)), name
