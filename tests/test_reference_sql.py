"""Every job with reference SQL returns exactly the rows of that SQL run in DuckDB.

The SQL re-states each job's definition independently (brute-force matching,
DuckDB's JSON functions, plain window functions), on the sf0.01 tables and on
the small tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from postsift.plans import  search
from tests.helpers import assert_same_rows, duck_views


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_saved_search_parse_agrees_with_reference(spark, duck, data_root, folder):
    from postsift.plans.reference_parts import PARSED_LINES_CTE

    tables_dir = os.path.join(data_root, folder)
    duck_views(duck, tables_dir)
    expected = duck.execute(
        "WITH " + PARSED_LINES_CTE + " SELECT line_no, query, valid, "
        "CASE WHEN valid THEN all_of END, CASE WHEN valid THEN none_of END FROM parsed_lines"
    ).fetchall()
    got = search.parse_saved_searches(spark, tables_dir)
    assert_same_rows(got.select("line_no", "query", "valid", "all_of", "none_of"), expected)
    assert got.where("NOT valid AND (error IS NULL OR error = '')").count() == 0
