import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from botsieve.llm import queries
from botsieve.llm.encoding import tokenizer_file
from botsieve.llm.token_files import MappedShard, read_token_files, write_token_files
from tests.llm.brute_force import as_bytes, checksum, token_ids
from tests.llm.corpus import make_documents_df, odd_rows, generate_text, read_table_rows
from tests.traffic import assert_rows


def write(spark, rows, path, **options):
    tokenizer_path = tokenizer_file(queries.STORAGE_TOKENIZER)
    write_token_files(
        make_documents_df(spark, rows), str(path), tokenizer_path, 1, **options
    )
    return read_token_files(spark, str(path))


def in_order(rows, transform_ids):
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = token_ids(text, queries.STORAGE_TOKENIZER)
        yield doc_id, start, len(ids), transform_ids(ids)
        start += len(ids)


def test_query_matches_reference_tokenizer(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert_rows(queries.arrow_token_files(spark, small_dir), in_order(rows, checksum))


@pytest.mark.parametrize(("length", "shards"), [(1, 2), (7, 1), (2048, 50)])
def test_edge_case_rows_round_trip(spark, tmp_path, length, shards):
    stored_df = write(
        spark, odd_rows(), tmp_path / "a b%20", sequence_length=length, shards=shards
    )
    assert_rows(stored_df, in_order(odd_rows(), as_bytes))


def test_shard_count_scales_with_corpus_with_one_read_partition_each(spark, tmp_path):
    rows = [(n, generate_text(n, 5)) for n in range(120)]
    stored_df = write(spark, rows, tmp_path / "tokens", documents_per_shard=10)
    assert len(list(tmp_path.rglob("*.arrows"))) == 12
    assert_rows(
        stored_df.groupBy(F.spark_partition_id()).count().select("count"), [(10,)] * 12
    )
    assert_rows(stored_df, in_order(rows, as_bytes))


def test_empty_table_round_trips_and_existing_output_dir_is_rejected(spark, tmp_path):
    assert_rows(write(spark, [], tmp_path / "tokens"), [])
    with pytest.raises(FileExistsError):
        write(spark, [], tmp_path / "tokens")


def test_ignores_orphan_file_from_failed_task_attempt(spark, tmp_path):
    rows = [(1, "kept")]
    write(spark, rows, tmp_path / "tokens")
    [shard_path] = tmp_path.rglob("*.arrows")
    shard_path.with_name("shard-000000-lost.arrows").write_bytes(
        shard_path.read_bytes()[:-20]
    )
    assert_rows(read_token_files(spark, f"{tmp_path}/tokens"), in_order(rows, as_bytes))


def test_sequences_and_masks_support_zero_copy_random_access(spark, tmp_path):
    rows = [(1, "short"), (2, f"{generate_text(0, 1000)} " * 600), (3, "last")]
    stored_df = write(spark, rows, tmp_path / "tokens", sequence_length=1000, shards=1)
    expected = list(in_order(rows, list))
    assert_rows(stored_df, [(*row, as_bytes(ids)) for *row, ids in expected])
    ids = [token for *_, doc_tokens in expected for token in doc_tokens]
    [shard_path] = tmp_path.rglob("*.arrows")
    batches = list(pa.ipc.open_stream(shard_path.read_bytes()))
    assert len(batches) > 2
    assert batches[0].schema.types[:2] == [
        pa.list_(pa.uint16(), 1000),
        pa.list_(pa.bool_(), 1000),
    ]

    allocated_before = pa.total_allocated_bytes()
    shard = MappedShard(str(shard_path))
    assert len(shard) == -(-len(ids) // 1000)
    for index in (700, 0, 523, 524, len(shard) - 1):
        sequence, mask = shard[index]
        unpadded_ids = ids[1000 * index :][:1000]
        assert sequence.tolist() == unpadded_ids + [0] * (1000 - len(unpadded_ids))
        assert mask.to_pylist() == [
            position < len(unpadded_ids) for position in range(1000)
        ]
        assert not sequence.flags.owndata
    assert pa.total_allocated_bytes() <= allocated_before
    with pytest.raises(IndexError):
        shard[len(shard)]
