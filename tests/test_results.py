from examlake.operators import rollups, scoring
from examlake.plans import results as jobs
from examlake.sources.tables import load_tables
from tests.helpers import assert_same, duck


def test_scorecard_matches_reference_sql(spark, sf01):
    df = jobs.sitting_scorecard(spark, sf01)
    assert_same(df, duck(sf01), scoring.SITTING_SCORECARD_SQL.replace("{as_of}", str(jobs.AS_OF)))


def test_pool_rollup_of_archive_matches_reference_sql(spark, sf01):
    t = load_tables(spark, sf01)
    assert_same(rollups.pool_rollup(t.results), duck(sf01), rollups.POOL_ROLLUP_SQL)


def test_sitting_histogram_matches_distinct_count_sql(spark, sf01):
    t = load_tables(spark, sf01)
    da = rollups.sitting_rollup(rollups.pool_rollup(t.results))
    sql = rollups.SITTING_HISTOGRAM_SQL.format(pool_rollup=rollups.POOL_ROLLUP_SQL.replace(
        "100 / greatest(count(marked_id), 1),", "100 / greatest(count(marked_id), 1) AS pool_percentage,")
        .replace("/ greatest(count(*) FILTER (WHERE marked_id <> 0), 1)\n",
                 "/ greatest(count(*) FILTER (WHERE marked_id <> 0), 1) AS pool_accuracy\n"))
    assert_same(rollups.sitting_histogram(da), duck(sf01), sql)
