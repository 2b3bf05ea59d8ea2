"""Test that each named query with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_data import write_edge_case_data
from tests.support import assert_matches_sql, write_data_folder
from tillstar.catalog import get_named_queries, get_sql_definitions

SQL_DEFINITIONS = get_sql_definitions()
# Exclude the empty case for sheet_rows_to_star because the load rejects an empty feed.
CASES = [
    (tables, name)
    for tables in ("sample", "awkward", "empty")
    for name in SQL_DEFINITIONS
]
CASES.remove(("empty", "sheet_rows_to_star"))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because one small query cannot use all cores."""
    folders = {
        "sample": data_dir,
        "awkward": write_edge_case_data(tmp_path_factory.mktemp("awkward")),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }

    def compare(tables: str, name: str) -> None:
        assert_matches_sql(
            get_named_queries()[name](spark, folders[tables]),
            SQL_DEFINITIONS[name],
            folders[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_sql_definition(comparisons, tables, name):
    comparisons[tables, name].result()
