"""DataFrame-in, DataFrame-out operators the jobs are built from."""

from martworks.operators.heavy_hitters import approx_top_values
from martworks.operators.keys import append_with_ids, key_problems, key_problems_of, max_id
from martworks.operators.numbering import dense_key_ordered, dense_key_unordered
from martworks.operators.point_in_time import point_in_time_join
from martworks.operators.sampling import keyed_sample
from martworks.operators.unnest import zip_arrays, zipped_inline, zipped_posexplode

__all__ = [
    "append_with_ids",
    "approx_top_values",
    "dense_key_ordered",
    "dense_key_unordered",
    "key_problems",
    "key_problems_of",
    "keyed_sample",
    "max_id",
    "point_in_time_join",
    "zip_arrays",
    "zipped_inline",
    "zipped_posexplode",
]
