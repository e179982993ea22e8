"""Check that sketch estimates stay within their error bounds of the exact values."""

import pytest

from plaudit.operators.linguistics import FEATURES
from plaudit.plans import language_sql, profiling, terms
from plaudit.plans.terms_sql import term_uses
from tests.support import run_sql

pytestmark = pytest.mark.parametrize("tables", ["site", "awkward"])


def test_distinct_terms(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    occurrences_sql = term_uses(
        "SELECT year(date) AS review_id, text FROM reviews WHERE date IS NOT NULL"
    )
    _, year_terms = run_sql(
        data_dir, f"SELECT DISTINCT review_id, term FROM ({occurrences_sql})"
    )

    estimates = terms.approx_distinct_terms(spark, data_dir).collect()
    assert sorted(row["year"] for row in estimates) == sorted(
        {year for year, _ in year_terms}
    )
    for year, yearly, cumulative in estimates:
        assert yearly == pytest.approx(sum(y == year for y, _ in year_terms), rel=0.03)
        assert cumulative == pytest.approx(
            len({term for y, term in year_terms if y <= year}), rel=0.03
        )


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_frequent_terms(spark, request, tables, share):
    data_dir = request.getfixturevalue(tables)
    occurrences_sql = term_uses("FROM reviews")
    _, rows = run_sql(
        data_dir, f"SELECT term, count(*) FROM ({occurrences_sql}) GROUP BY term"
    )
    counts = dict(rows)
    total = sum(counts.values())

    estimates = terms.approx_frequent_terms(spark, data_dir, share=share).collect()
    frequent_terms = {term for term, count in rows if count >= share * total}
    assert frequent_terms and frequent_terms <= {row["term"] for row in estimates}
    for row in estimates:
        assert row["total"] == total
        assert counts[row["term"]] >= share / 2 * total
        assert abs(row["occurrences"] - counts[row["term"]]) <= share / 4 * total


def test_feature_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns, rows = run_sql(data_dir, language_sql.FEATURE_TABLE)
    values_by_column = dict(zip(columns, zip(*rows)))

    estimates = profiling.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * len(FEATURES)
    for feature, percentile, value in estimates:
        rank = percentile / 100 * len(rows)
        tolerance = 0.001 * len(rows) + 1
        assert value in values_by_column[feature]
        assert sum(x < value for x in values_by_column[feature]) <= rank + tolerance
        assert sum(x <= value for x in values_by_column[feature]) >= rank - tolerance
