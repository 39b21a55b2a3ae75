"""Cases in which rounding, nulls or differing files could go unnoticed."""

import pytest

from barcast.models.drift import fit_ar1_css
from barcast.sources.exchange import EXCHANGE_CSV_HEADERS, read_exchange_csv
from barcast.sources.export import _multiset_fingerprint
from tests.helpers import bars_df, daily


def test_flat_closes_have_no_slope(spark):
    row = fit_ar1_css(bars_df(spark, daily("FLAT", [10.3] * 40 + [10.2]))).first()
    assert (row.n_pairs, row.phi, row.intercept) == (40, None, None)


def test_fingerprint_tells_where_a_null_is(spark):
    schema = "a int, b int, year int"
    one, other = (_multiset_fingerprint(spark.createDataFrame([row], schema), ["a", "b"]).first() for row in ((None, 5, 2024), (5, None, 2024)))
    assert one.fingerprint != other.fingerprint


def test_files_with_other_column_order_are_refused(spark, tmp_path):
    headers = list(EXCHANGE_CSV_HEADERS)
    paths = [str(tmp_path / name) for name in ("a.csv", "b.csv")]
    for path, order in zip(paths, (headers, headers[::-1])):
        with open(path, "w") as out:
            out.write(",".join(order) + "\n" + ",".join(f"value of {h}" for h in order) + "\n")
    for path in paths:
        assert read_exchange_csv(spark, path).first()[0] == f"value of {headers[0]}"
    with pytest.raises(Exception, match="(?i)header"):
        read_exchange_csv(spark, paths).collect()
