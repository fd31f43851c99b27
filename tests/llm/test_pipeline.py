import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df_from_rows,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    make_duplicate_and_null_id_rows,
    words_of,
    write_data_dir,
)

BENCHMARK_ITEM = generate_text(20, "benchmark item")


def folder(path, texts, good=(), bad=()):
    labels = {
        "doc_id": [-1, *good, *bad],
        "quality": [1] * (1 + len(good)) + [0] * len(bad),
    }
    return write_data_dir(
        path, texts, labels=labels, benchmark={"item_id": [0], "text": [BENCHMARK_ITEM]}
    )


def test_drops_injected_bad_documents_and_preserves_clean_ones(spark, tmp_path):
    clean_texts = [generate_text(100 + 5 * i, i) for i in range(40)]
    passage = generate_text(51, "passage")
    # Synthetic duplicates and corrupted text.
    bad_texts = [
        clean_texts[0],
        clean_texts[39].replace(" ", " extra ", 1),
        f"{generate_text(90, 'leak')} {BENCHMARK_ITEM}",
        "Too short.",
        None,
        generate_text(90, "labelled junk").replace(" ", " | "),
        generate_text(90, "junk").replace(" ", " | "),
        f"{generate_text(49, 'too little of its own')}3{passage}",
    ]
    texts_with_passage = [
        f"{generate_text(70, 'left')}1{passage}",
        f"{generate_text(70, 'right')}2{passage}",
    ]
    data_dir = folder(
        tmp_path,
        clean_texts + texts_with_passage + bad_texts,
        good=range(0, 40, 2),
        bad=[47],
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "tokens_used",
    ]
    expected = clean_texts + [text.removesuffix(passage) for text in texts_with_passage]
    assert [(row.text, row.n_chars) for row in sorted(result.collect())] == [
        (text, len(text)) for text in expected
    ]


def make_edge_case_documents(spark):
    return make_documents_df_from_rows(
        spark,
        [
            *make_duplicate_and_null_id_rows()[0],
            *enumerate(make_edge_case_texts(), start=10),
        ],
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", range(10, 22)),
        ("near_dedup", [23]),
        ("suffix_array_dedup", range(20, 24)),
        ("decontamination", []),
    ],
)
def test_filter_stages_handle_edge_cases_and_column_name_collisions(
    spark, tmp_path, name, dropped
):
    docs_df = make_edge_case_documents(spark)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder(tmp_path, []))
    expected = [
        (doc_id, "extra") for doc_id in (1, 2, *range(10, 25)) if doc_id not in dropped
    ]
    assert (
        result.dtypes == docs_df.dtypes
        and sorted(result.select("doc_id", "kept").collect()) == expected
    )


def test_mix_handles_edge_cases_and_column_name_collisions(spark, tmp_path):
    texts = make_duplicate_and_null_id_rows()[1] | dict(
        enumerate(make_edge_case_texts(), start=10)
    )
    mixed_rows = corpus_pipeline.mix(
        spark, make_edge_case_documents(spark), folder(tmp_path, [])
    ).collect()
    assert sum(row.tokens_used for row in mixed_rows) == sum(
        len(words_of(text)) for text in texts.values()
    )
    assert all(
        row.tokens_used > 0 and (row.text, row.kept) == (texts[row.doc_id], "extra")
        for row in mixed_rows
    )
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_table(spark, tmp_path, name, stage):
    assert stage(spark, make_documents_df(spark, []), folder(tmp_path, [])).count() == 0
