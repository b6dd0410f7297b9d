import pytest

from examlake.operators import catalog, validation
from examlake.plans import catalog as jobs
from tests.helpers import assert_same, duck

CASES = [
    ("pool_list", catalog.POOL_LIST_SQL),
    ("test_list", catalog.TEST_LIST_SQL),
    ("question_details", catalog.QUESTION_DETAILS_SQL),
    ("test_details", catalog.TEST_DETAILS_SQL),
    ("search_colleges", catalog.SEARCH_COLLEGES_SQL),
    ("validate_questions", validation.VALIDATE_QUESTIONS_SQL),
    ("validate_tests", validation.VALIDATE_TESTS_SQL),
    ("slug_keys", validation.SLUG_KEYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf01, name, sql):
    df = getattr(jobs, name)(spark, sf01)
    assert_same(df, duck(sf01), sql)
