"""Questions can be put to what the change jobs and the rebuilds have written."""

import pytest

from keelbook import cli
from keelbook.audits import jobs as audits
from keelbook.loads import jobs as loads
from keelbook.opening import open_registry
from keelbook.plans import jobs as plans
from keelbook.sources.schema import EXTRACTS
from tests.planting import make_club_with_rows, make_request, make_trip
from tests.support import assert_same_rows, rows_of, write_tables


def test_a_created_sailor_is_listed_from_the_store(spark, tmp_path, capsys):
    fields = {"email": "s7", "firstname": "Gil", "surname": "Hart", "stype": "junior"}
    tables = make_club_with_rows(
        {"form_requests": [make_request(1, "sailors", "create", **fields)]}
    )
    data_dir = write_tables(tmp_path / "data", tables)
    store_dir = str(tmp_path / "store")
    cli.main(["create_sailors", data_dir, "--store-dir", store_dir])
    cli.main(["list_sailors", data_dir])
    assert "Hart" not in capsys.readouterr().out
    cli.main(["list_sailors", store_dir])
    assert "Hart" in capsys.readouterr().out
    assert plans.list_reservations(spark, store_dir).count() == 5


@pytest.mark.parametrize(
    ("rebuild", "not_kept"),
    [
        (loads.rebuild_natural_key_model, ("jurisdictions", "valid_in", "crosses")),
        (loads.rebuild_id_key_model, ("valid_for",)),
    ],
)
def test_a_rebuilt_model_gives_back_the_accepted_records(
    spark, club_dir, tmp_path, for_each, rebuild, not_kept
):
    data_dir = write_tables(
        tmp_path / "data",
        make_club_with_rows({"trips": [make_trip(5, 4, 5, skipper="x")]}),
    )
    rebuild(spark, data_dir, namespace=rebuild.__name__, output_dir=tmp_path)
    model_dir = f"{tmp_path}/{rebuild.__name__}"

    def records(folder, name):
        rows = open_registry(spark, folder).rows(name).drop(*not_kept)
        # A model keeps the scope of a certificate as a set of rows, in no order.
        unordered = {
            scope: f"sort_array({scope})" for scope in ("valid_for", "valid_in")
        }
        return rows_of(
            rows.selectExpr(*(unordered.get(column, column) for column in rows.columns))
        )

    def check(name):
        assert_same_rows(records(model_dir, name), records(club_dir, name))

    for_each([table.name for table in EXTRACTS if table.name not in not_kept], check)
    assert rows_of(audits.audit_foreign_keys(spark, model_dir)) == []


def test_the_trip_view_of_a_rebuild_is_read_by_another_session(spark, club_dir):
    loads.rebuild_natural_key_model(spark, club_dir, namespace="lasting")
    view = spark.newSession().table("lasting.trip_info")
    expected = plans.trip_info(spark, club_dir)
    assert view.dtypes == expected.dtypes
    assert_same_rows(rows_of(view), rows_of(expected))


def test_a_model_without_rows_can_be_asked_too(spark, empty_dir, tmp_path):
    loads.rebuild_id_key_model(spark, empty_dir, namespace="bare", output_dir=tmp_path)
    assert rows_of(plans.trip_info(spark, f"{tmp_path}/bare")) == []
