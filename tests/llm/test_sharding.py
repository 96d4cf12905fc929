"""Tests for stratified sharding, using a sort-based reference implementation and shard invariants."""

import hashlib
import re
import shutil
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, with_conflicting_columns
from tests.plan_record import recorded_plans
from voltyard.llm.queries import SHARD_PLACES_SQL, document_shards
from voltyard.llm.ranking import with_rank
from voltyard.llm.shard_files import ShardFiles
from voltyard.llm.sharding import assign_shards, build_mixture_report, write_shards

SCHEMA = "doc_id long, source string, text string"
SOURCE_SIZES = {"web": 700, "books": 200, None: 90, "": 11, "rare": 1, "rarer": 1}
ROWS = [
    (n, source, "equal texts")
    for n, source in enumerate(
        name for name in SOURCE_SIZES for _ in range(SOURCE_SIZES[name])
    )
]


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE partition coalescing so that these small inputs still exercise ranking across partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def collect_shard_assignments(sharded_df):
    return {row.doc_id: (row.shard, row.slot) for row in sharded_df.collect()}


def expected_shard_assignments(rows, num_shards, seed):
    source_counts, sort_keys = Counter(), []
    for digest, doc_id, source in sorted(
        (hashlib.md5(f"{seed}:{n}".encode()).hexdigest(), n, s) for n, s, _ in rows
    ):
        sort_keys.append(
            ((source_counts[source] + 0.5) / SOURCE_SIZES[source], digest, doc_id)
        )
        source_counts[source] += 1
    ids_by_shard = defaultdict(list)
    for position, (_, _, doc_id) in enumerate(sorted(sort_keys)):
        ids_by_shard[position * num_shards // len(rows)].append(doc_id)
    return {
        doc_id: (shard, slot)
        for shard in ids_by_shard
        for slot, doc_id in enumerate(ids_by_shard[shard])
    }


@pytest.mark.parametrize(("shards", "seed", "partitions"), [(16, 0, 1), (7, 5, 6)])
def test_shard_assignments_match_reference_sort(spark, shards, seed, partitions):
    df = make_df(spark, SCHEMA, ROWS).repartition(partitions)
    assert collect_shard_assignments(
        assign_shards(df, shards, seed)
    ) == expected_shard_assignments(ROWS, shards, seed)


def test_written_shards_are_balanced_sorted_and_stratified(spark, tmp_path):
    write_shards(
        assign_shards(make_df(spark, SCHEMA, ROWS), 4), str(tmp_path / "shards")
    )
    written_rows = []
    for shard in range(4):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) > 1 and len(rows) in (250, 251)
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        for sample in (rows, rows[:40]):
            counts = Counter(row["source"] for row in sample)
            for source, size in SOURCE_SIZES.items():
                share = size / len(ROWS)
                assert abs(counts[source] - share * len(sample)) < 1 + share * len(
                    SOURCE_SIZES
                )
        written_rows += [(row["doc_id"], row["source"], row["text"]) for row in rows]
    assert Counter(written_rows) == Counter(ROWS)


def test_copied_shards_resume_from_any_slot_and_report_integrity_errors(
    spark, tmp_path
):
    rows = ROWS + [(None, None, text) for text in EDGE_CASE_TEXTS] * 2
    sharded_df = assign_shards(
        with_conflicting_columns(
            make_df(spark, SCHEMA, rows), "file", "rows", "uri", "hash"
        ),
        3,
    )
    ShardFiles.write(sharded_df, str(tmp_path / "written"))
    copy_dir = shutil.copytree(tmp_path / "written", tmp_path / "a copy")
    shards = ShardFiles(spark, str(copy_dir))
    assert shards.faults().collect() == [] and sum(
        row.rows for row in shards.manifest().collect()
    ) == len(rows)

    consumed_file, modified_file = (
        min(copy_dir.glob(f"shard={shard}/*.parquet")) for shard in (0, 1)
    )
    next_slots = {0: pq.read_metadata(consumed_file).num_rows, 2: 7, 9: 0}
    consumed_file.rename(modified_file.with_name("stray.parquet"))
    table = pq.ParquetFile(modified_file).read()
    pq.write_table(
        table.set_column(2, "text", [["made up", *table["text"].to_pylist()[1:]]]),
        modified_file,
    )
    expected = [
        row
        for row in sharded_df.collect()
        if row.slot >= next_slots.get(row.shard, len(rows))
    ]
    assert Counter(shards.remaining(next_slots).collect()) == Counter(expected)
    expected_faults = {
        (0, consumed_file.name, "missing"),
        (1, modified_file.name, "changed"),
        (1, "stray.parquet", "unlisted"),
    }
    assert set(shards.faults().collect()) == expected_faults


def test_empty_shards_can_be_written_and_read(spark, tmp_path):
    shards = ShardFiles.write(
        make_df(spark, f"{SCHEMA}, shard int, slot long", []), str(tmp_path / "written")
    )
    assert (
        shards.manifest().collect()
        == shards.faults().collect()
        == shards.remaining({0: 0}).collect()
        == []
    )


def test_assigns_slots_to_edge_case_and_duplicate_rows_and_preserves_other_columns(
    spark,
):
    rows = (
        [(1, "web", text) for text in EDGE_CASE_TEXTS]
        + [(None, None, None)] * 3
        + [(2, "web", "twice")] * 2
    )
    conflicting_columns = ("row", "rank", "copy", "draw", "stratum", "shard", "slot")
    first, second = (
        assign_shards(
            with_conflicting_columns(
                make_df(spark, SCHEMA, input_rows), *conflicting_columns
            ),
            5,
        )
        .orderBy("shard", "slot")
        .collect()
        for input_rows in (rows, rows[::-1])
    )
    assert first == second
    assert Counter(row[:8] for row in first) == Counter(
        (*row, *["extra"] * 5) for row in rows
    )
    assert [row[8:] for row in first] == [
        (s, slot) for s, count in enumerate([3, 2, 3, 2, 2]) for slot in range(count)
    ]


def test_mixture_report_compares_shard_strata_with_corpus_distribution(spark):
    schema = "shard int, source string"
    rows = [(0, "web")] * 2 + [(1, "web")] * 4 + [(1, None)] * 2
    report_df = build_mixture_report(
        with_conflicting_columns(make_df(spark, schema, rows), "own", "rows", "stratum")
    )
    assert report_df.orderBy("shard", "stratum").collect() == [
        (0, "web", 2, 1.5),
        (1, None, 2, 1.5),
        (1, "web", 4, 4.5),
    ]
    assert build_mixture_report(make_df(spark, schema, [])).collect() == []


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert sorted(
        collect_shard_assignments(
            assign_shards(make_df(spark, SCHEMA, ROWS[:2]), 16)
        ).values()
    ) == [(0, 0), (8, 0)]
    assert assign_shards(make_df(spark, SCHEMA, []), 16).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(make_df(spark, SCHEMA, []), 0)


def test_large_group_is_ranked_across_multiple_partitions(spark):
    ranked_rows = (
        with_rank(make_df(spark, SCHEMA, ROWS), ["source"], ["doc_id"])
        .where("source = 'web'")
        .collect()
    )
    assert all((row.rank, row.group_size) == (row.doc_id, 700) for row in ranked_rows)
    assert max(Counter(row.row_no >> 33 for row in ranked_rows).values()) < 200


def test_query_matches_reference_sql_without_python_workers(spark, small_corpus):
    with recorded_plans() as plans:
        actual = document_shards(spark, small_corpus).toArrow()
    assert not re.search(
        "Python|Pandas|InArrow|ExistingRDD", "".join(plan for _, plan in plans)
    )
    assert_same_rows(
        actual.select(["doc_id", "size", "shard", "slot"]),
        run_duckdb_query(SHARD_PLACES_SQL, small_corpus),
    )
    texts = (
        pq.read_table(f"{small_corpus}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert actual.sort_by("doc_id")["text_crc32"].to_pylist() == [
        zlib.crc32(text.encode()) for text in texts
    ]
