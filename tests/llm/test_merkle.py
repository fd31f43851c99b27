import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mailscope.llm import queries
from mailscope.llm.merkle import (
    Manifest,
    compute_root_from_proof,
    proof_digest,
    write_manifest,
)
from mailscope.session import create_small_dataframe
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm import plain_merkle as plain
from tests.llm.corpus import (
    make_documents_df_from_rows,
    make_documents_df,
    get_executed_plan,
    make_edge_case_texts,
    make_duplicate_and_null_id_rows,
)


def make_documents_by_source(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (i * 37 % 1009 - 500, source, None, 1, f"text {i}")
        for i, source in enumerate(sources)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "doc_id long, source string, lang string, n_chars long, text string",
    )


def collect_proof_tuples(proofs_df):
    return [(*row[:5], list(map(tuple, row.proof))) for row in proofs_df.collect()]


def test_manifest_proofs_match_reference_tree(spark, data_dir):
    expected = plain.proofs(read_table_rows(data_dir, "documents"))
    assert_same_rows(
        collect_proof_tuples(queries.manifest_proofs(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    "fan_out, stride, levels",
    [(16, 2, [0, 2, 4]), (2, 3, [0, 3, 6, 9]), (7, 1, [0, 1, 2, 3])],
)
def test_stored_levels_follow_stride_for_any_tree_height(
    spark, configure, tmp_path, fan_out, stride, levels
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # The last two sources would sort in the opposite order in UTF-16.
    docs_df = make_documents_by_source(
        spark, {"b": 257, None: 1, "": 16, "a": 17, "B": 2, "c": 256, "～": 3, "😀": 1}
    )
    write_manifest(
        docs_df.repartition(5), str(tmp_path), fan_out=fan_out, stride=stride
    )
    assert_same_rows(
        collect_proof_tuples(Manifest(spark, str(tmp_path)).proofs()),
        plain.proofs(docs_df.collect(), fan_out),
    )
    assert sorted(path.name for path in (tmp_path / "rows").iterdir()) == [
        f"level={level}" for level in levels
    ]


@pytest.mark.parametrize(
    "sizes", [{"only": 1}, {"only": 40}, {f"host{i}": 1 for i in range(300)}]
)
def test_handles_single_row_single_source_and_one_row_per_source(
    spark, tmp_path, sizes
):
    docs_df = make_documents_by_source(spark, sizes)
    assert_same_rows(
        collect_proof_tuples(write_manifest(docs_df, str(tmp_path)).proofs()),
        plain.proofs(docs_df.collect()),
    )


def test_includes_edge_case_and_duplicate_rows_as_leaves(spark, tmp_path):
    docs_df = make_documents_df_from_rows(
        spark,
        [
            *make_duplicate_and_null_id_rows()[0],
            *enumerate(make_edge_case_texts(), start=10),
        ],
    )
    docs_df = docs_df.withColumns(
        {
            name: F.lit("extra")
            for name in ("tree", "digest", "position", "serial", "id", "proof")
        }
    )
    verification_df = write_manifest(docs_df, str(tmp_path)).verify(docs_df)
    assert_same_rows(
        collect_proof_tuples(verification_df), plain.proofs(docs_df.collect())
    )
    assert verification_df.filter("NOT verified").isEmpty()


def test_only_modified_missing_and_added_rows_fail_verification(spark, tmp_path):
    docs_df = make_documents_df(spark, [f"Text {i}" for i in range(40)] + [None, ""])
    manifest = write_manifest(docs_df, str(tmp_path))
    # Corrupt a copy on purpose: change a text and a language, replace a null with "", drop a row and add another.
    corrupted_text = F.expr(
        "CASE doc_id WHEN 3 THEN lower(text) WHEN 40 THEN '' ELSE text END"
    )
    corrupted_df = docs_df.withColumns(
        {"text": corrupted_text, "lang": F.expr("if(doc_id = 4, 'de', lang)")}
    )
    corrupted_df = corrupted_df.withColumn(
        "doc_id", F.expr("if(doc_id = 9, 99, doc_id)")
    )
    results = {row.doc_id: row for row in manifest.verify(corrupted_df).collect()}
    assert {doc_id for doc_id, row in results.items() if not row.verified} == {
        3,
        4,
        9,
        40,
        99,
    }
    assert results[9].folded_root is None and results[99].proof is None
    for row in corrupted_df.filter("doc_id < 99").collect():
        assert results[row.doc_id].folded_root == plain.fold(
            plain.leaf(row), results[row.doc_id].proof
        )


def test_filtered_proofs_are_independently_verifiable(spark, tmp_path):
    docs_df = make_documents_by_source(spark, {"a": 700, "b": 5})
    manifest = write_manifest(docs_df, str(tmp_path))
    proofs_df = manifest.proofs(F.col("doc_id") < -495)
    expected = [row for row in plain.proofs(docs_df.collect()) if row[0] < -495]
    assert_same_rows(collect_proof_tuples(proofs_df), expected)
    digests_df = proofs_df.select(
        compute_root_from_proof(F.col("leaf"), F.col("proof")),
        proof_digest(F.col("proof")),
    )
    siblings = ([node for _, step in row[-1] for node in step] for row in expected)
    assert_same_rows(
        digests_df.collect(),
        [(manifest.root, plain.digest(nodes)) for nodes in siblings],
    )


def test_row_proofs_are_not_shuffled(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        write_manifest(
            make_documents_by_source(spark, {"a": 300, "b": 5}), str(tmp_path)
        ).proofs()
    )
    assert plan.split("Exchange")[0].count("Generate") == 2 and "Python" not in plan


def test_handles_empty_table_and_rejects_existing_path(spark, tmp_path):
    manifest = write_manifest(make_documents_df(spark, []), str(tmp_path))
    assert (
        manifest.root is None
        and manifest.verify(make_documents_df(spark, [])).isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_manifest(make_documents_df(spark, ["text"]), str(tmp_path))
