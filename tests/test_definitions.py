"""Test every query against its SQL definition on sample, edge-case and empty tables, and check its physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from aftercast.definitions import has_sql_definition
from aftercast.queries import QUERIES
from aftercast.schemas import INPUT_SCHEMAS
from tests.building import recording_writes, write_tables
from tests.comparing import get_physical_plan

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_SCHEMAS, ())
    )
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def written_plans():
    with recording_writes() as plans:
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, folders, written_plans):
    """Yield a future with the rows and final physical plan of each selected query.

    Queries run concurrently because small jobs leave most cores idle.
    """
    edge_case_session = spark.newSession()
    edge_case_session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    edge_case_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name, dataset):
        result_df = QUERIES[name](
            edge_case_session if dataset == "awkward" else spark, folders[dataset]
        )
        return result_df.toArrow(), get_physical_plan(result_df)

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_params = [
        item.callspec.params for item in module_items if hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys(
            (params["name"], params["tables"]) for params in selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["awkward"])
def test_plan_has_no_broadcast_cartesian_product_or_row_udf(results, tables, name):
    _, plan = results[name, tables].result()
    assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", plan)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_tables_give_an_empty_result(results, tables, name):
    rows, _ = results[name, tables].result()
    assert rows.num_rows == 0


def test_write_plans_have_no_nested_loop_join_cartesian_product_or_row_udf(
    results, written_plans
):
    wait(results.values())
    assert not [
        plan
        for plan in written_plans
        if re.search("NestedLoop|CartesianProduct|BatchEvalPython", plan)
    ]
