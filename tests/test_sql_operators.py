"""Single-operator queries against their reference SQL on tables with NULLs and repeats."""

from __future__ import annotations

import pytest

from martworks.plans import sql_operators as Q
from martworks.plans import sql_operators_sql as S
from tests.conftest import assert_matches_sql, source_dir

NAMES = [
    "table_scan", "filter_compare", "filter_in_list", "filter_not_null", "filter_between",
    "case_searched", "case_simple", "if_else", "coalesce_default", "cast_types", "scalar_subquery",
    "join_semi", "agg_min_max", "distinct_rows", "union_all", "str_concat", "hash_md5",
    "math_arithmetic", "math_mod_abs", "math_floor_round", "math_safe_divide", "date_subtract",
    "timestamp_shift", "timestamp_to_date", "date_extract", "array_sequence", "array_transform",
    "array_explode", "struct_path",
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_operator_query_matches_sql(spark, scale, name):
    df = getattr(Q, name)(spark, source_dir(scale))
    assert_matches_sql(df, getattr(S, f"{name.upper()}_SQL"), source_dir(scale))
