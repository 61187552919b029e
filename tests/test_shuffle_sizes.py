"""Rows are shuffled only when necessary, even if no table is small enough to broadcast."""

import re
from unittest.mock import Mock

import pytest

from keelbook.audits import bookings, certificates, declared
from keelbook.loads import id_key_model, natural_key_model, rebuild
from keelbook.opening import open_registry
from keelbook.operators import joins, sparse
from keelbook.operators.sieve import bloom_prefilter, split
from keelbook.sources import ledger
from keelbook.sources.registry import Registry
from keelbook.sources.schema import CREW
from keelbook.sources.store import VersionedStore
from keelbook.workflows import migration
from tests.planting import (
    make_reservation,
    make_club_with_rows,
    make_crew_member,
    make_trip,
)
from tests.support import (
    rows_of,
    new_session_with_conf,
    new_session_with_group_limit,
    write_tables,
)


@pytest.fixture
def large(spark):
    return new_session_with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    """Write the small club plus 300 reservations, each with s1 as its crew and one trip."""
    extra_rows = {
        "reservations": [make_reservation(1, 5, cni=f"c{n}") for n in range(300)],
        "crew": [make_crew_member(1, 5, "s1") | {"cni": f"c{n}"} for n in range(300)],
        "trips": [
            make_trip(100 + n, 1, 2, cni=f"c{n}", skipper="s1") for n in range(300)
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("fleet"), make_club_with_rows(extra_rows)
    )


@pytest.fixture
def fleet(large, fleet_dir):
    return Registry.read(large, fleet_dir)


@pytest.fixture
def shuffles_by(capsys):
    """Return a function that counts the shuffles whose partitioning key includes a column."""

    def count_shuffles(df, column: str) -> int:
        df.explain()
        return len(
            re.findall(f"Exchange hashpartitioning.*{column}#", capsys.readouterr().out)
        )

    return count_shuffles


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that wraps a module's function in a spy to record its calls."""

    def install_spy(module, name: str) -> Mock:
        monkeypatch.setattr(module, name, spy := Mock(wraps=getattr(module, name)))
        return spy

    return install_spy


def test_split_preserves_rows_and_matches_across_key_types(spark):
    df = spark.range(1000)
    for key_type in ("bigint", "int"):
        keys_df = spark.range(10).selectExpr(f"{key_type}(id) AS id")
        candidates, unmatched = map(rows_of, split(df, [keys_df]))
        assert sorted(candidates + unmatched) == rows_of(df)
        assert (
            set(rows_of(keys_df))
            <= set(candidates)
            == set(rows_of(bloom_prefilter(df, keys_df, ["id"])))
        )


def test_commit_joins_only_deletion_candidates(large, fleet_dir, watch, shuffles_by):
    fleet_ledger = ledger.Ledger.open(large, fleet_dir)
    join_spy = watch(ledger, "flag_matches")
    crew_df = fleet_ledger.current().rows("crew")
    fleet_ledger.commit(
        {"crew": ledger.Delta(removed=[crew_df.filter("cni = 'c7'").select("cni")])},
        logs={},
    )
    stored_df = fleet_ledger.current().records("crew", "*")
    assert sorted(rows_of(stored_df)) == sorted(rows_of(crew_df.filter("cni != 'c7'")))
    assert (
        join_spy.call_args.args[0].count() < 10 and shuffles_by(stored_df, "cni") == 0
    )


def test_sparse_anti_join_preserves_duplicates_and_null_keys(large):
    left_df = large.range(40).selectExpr("nullif(id % 20, 0) AS k", "id % 2 AS v")
    right_df = large.range(18).selectExpr("nullif(id, 0) AS k")
    expected = sorted(rows_of(joins.anti_join(left_df, right_df, ["k"])), key=repr)
    assert (
        sorted(rows_of(sparse.sparse_anti_join(left_df, right_df, ["k"])), key=repr)
        == expected
    )


def test_only_responsible_crew_members_are_joined_to_reservations(fleet, watch):
    join_spy = watch(bookings, "flag_matches")
    crew_df = (
        fleet.rows("crew").replace("s1", "s9", "sailor").toDF(*CREW.stored_columns)
    )
    registry = Registry(
        fleet.spark, lambda name: crew_df if name == "crew" else fleet.rows(name)
    )
    not_in_crew_df = bookings.find_ineligible_responsibles(registry).filter(
        "problem = 'responsible_not_in_crew'"
    )
    assert not_in_crew_df.filter("cni LIKE 'c%'").count() == 300
    assert join_spy.call_args_list[0].args[1].count() < 30


def test_deduplicate_sparse_keeps_distinct_rows_with_same_key(large):
    df = large.range(200).selectExpr("nullif(id % 190, 0) AS k", "array(id = 195) AS v")
    expected = sorted(rows_of(df.distinct()), key=repr)
    assert sorted(rows_of(sparse.deduplicate_sparse(df, ["k"])), key=repr) == expected


def test_sparse_left_join_matches_regular_left_join(large):
    df = large.range(100).selectExpr("nullif(id, 0) AS k")
    lookup_df = large.range(3).selectExpr("id AS k", "-id AS v")
    expected = sorted(rows_of(df.join(lookup_df, ["k"], "left")), key=repr)
    assert (
        sorted(rows_of(sparse.sparse_left_join(df, [(lookup_df, ["k"])])), key=repr)
        == expected
    )


def test_migration_converts_each_large_table_once(
    large, fleet_dir, monkeypatch, shuffles_by
):
    def convert(name):
        return large.read.parquet(f"{fleet_dir}/{name}.parquet").distinct()

    def count_shuffles(registry, *_):
        table_names = ("reservations", "crew", "trips")
        return [shuffles_by(registry.records(name, "*"), "cni") for name in table_names]

    monkeypatch.setattr(migration, "model_extracts", lambda *_: convert)
    monkeypatch.setattr(migration, "rebuild", count_shuffles)
    assert migration.migrate(large, "model", "moved", "output") == [0, 0, 0]


def test_reading_model_skips_deduplication(large, fleet, tmp_path, shuffles_by):
    reservations_df = fleet.rows("reservations")
    store = VersionedStore(large, tmp_path)
    reservations_df.write.parquet(f"{tmp_path}/load/reservation/verdict=loaded")
    store.notes = {
        rebuild.MODEL_NAME: natural_key_model.MODEL.name,
        rebuild.LOAD_DIR: "load",
        rebuild.SCHEMAS: {"reservation": reservations_df.schema.toDDL()},
    }
    store.commit()
    records_df = open_registry(large, str(tmp_path)).records("reservations")
    assert (
        records_df.count() == reservations_df.count()
        and shuffles_by(records_df, "cni") == 0
    )


def test_batch_too_large_to_broadcast_still_prefilters_table(large, watch):
    per_key_spy = watch(joins, "per_key")
    flagged_df = joins.flag_stored(
        large.range(-1, 2), large.range(5000), ["id"], "found"
    )
    assert sorted(rows_of(flagged_df)) == [(-1, False), (0, True), (1, True)]
    assert per_key_spy.call_args.args[0].count() < 100


def test_short_duplicate_keys_are_counted_across_partitions(large, tmp_path):
    data_dir = write_tables(
        tmp_path, {"trips": [make_trip(n // 2, 1, 2) for n in range(400)]}
    )
    duplicates_df = declared.find_duplicate_keys(Registry.read(large, data_dir))
    rows = rows_of(
        duplicates_df.selectExpr("int(row_key)", "n_rows", "spark_partition_id()")
    )
    assert sorted(row[:2] for row in rows) == [(n, 2) for n in range(200)]
    assert len({row[2] for row in rows}) > 4


def test_repeated_values_counts_hot_and_regular_keys(spark):
    df = (
        new_session_with_group_limit(spark, 20)
        .range(105)
        .selectExpr("least(id div 2, 2) AS k")
    )
    assert sorted(rows_of(sparse.repeated_values(df, ["k"]))) == [
        (0, 2),
        (1, 2),
        (2, 101),
    ]


def test_certificate_jurisdictions_are_shuffled_only_for_join(fleet, shuffles_by):
    # The other two shuffles are for the crossings and the result.
    assert (
        shuffles_by(certificates.uncovered_crossings(fleet), "jurisdiction_code") == 3
    )


def test_load_joins_only_potentially_orphaned_crew_rows(fleet, watch):
    split_spy = watch(sparse, "split")
    (table,) = (
        table for table in natural_key_model.MODEL.tables if table.name == "authorised"
    )
    reservations_df = fleet.rows("reservations").filter("cni != 'c7'")
    loaded_tables = {"reservation": reservations_df, "sailor": fleet.rows("sailors")}
    rejected_df = rebuild._validate_rows(
        table, table.source(fleet), {}, loaded_tables
    ).filter("verdict = 'refused'")
    assert rows_of(rejected_df, "cni", "reason") == [("c7", "reservation_not_loaded")]
    assert [keys_df.count() for keys_df in split_spy.call_args.args[1]] == [1, 0]


def test_hash_collisions_preserve_unique_ids_and_foreign_keys(
    spark, club_dir, tmp_path, monkeypatch
):
    def make_colliding_id_expr(key_columns):
        return f"(pmod(xxhash64({', '.join(key_columns)}), 4) + {1 << 62}L)"

    for module in (rebuild, id_key_model):
        monkeypatch.setattr(module, "usual_id", make_colliding_id_expr)
    source_registry = Registry.read(spark, club_dir)
    rebuild.rebuild(source_registry, id_key_model.MODEL, "clashing", str(tmp_path))
    for table in ("sailor", "location", "reservation"):
        ids = rows_of(spark.table(f"clashing.{table}"), f"{table}_id")
        assert len(set(ids)) == len(ids)
    model_registry = open_registry(spark, f"{tmp_path}/clashing")
    for name in ("crew", "trips"):
        assert sorted(rows_of(model_registry.rows(name))) == sorted(
            rows_of(source_registry.rows(name))
        )


def test_parts_with_deletes_are_found_without_full_table_join(large, fleet_dir, watch):
    fleet_ledger = ledger.Ledger.open(large, fleet_dir)
    join_spy = watch(ledger, "matching")
    trips_df = fleet_ledger.extracts.rows("trips")
    fleet_ledger.commit({"trips": ledger.Delta()}, logs={})
    deleted_keys_df = trips_df.filter("cni = 'c7'").select("start_date", "cni")
    fleet_ledger.commit({"trips": ledger.Delta(removed=[deleted_keys_df])}, logs={})
    assert fleet_ledger.current().rows("trips").count() == trips_df.count() - 1
    assert join_spy.call_args.args[0].count() < 10
