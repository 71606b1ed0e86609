from collections import Counter

import corpus_pipeline
from lakedock.llm.scratch import workspace
from tests.helpers import to_multiset, collect_dicts, write_part
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    edge_case_rows,
    random_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_outputs_expected_rows_and_preserves_columns(spark, tmp_path):
    item = random_text("item", 25)
    write_part(tmp_path, "benchmark", ITEMS_SCHEMA, [(1, item)])
    clean = [
        (n, random_text(n, 200, lang), lang, "web" if n % 5 else "news")
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    dirty = [
        (100, f"{clean[3][1]} more", "en", "web"),
        (101, f"{random_text(101, 90)} {item}", "en", "web"),
    ]
    docs = documents(spark, clean + dirty + edge_case_rows())
    results = {}
    input_rows = to_multiset(docs).keys()
    with workspace(spark) as materialize:
        for name, stage in corpus_pipeline.PIPELINE_STAGES:
            docs = materialize(stage(spark, docs, str(tmp_path)))
            results[name] = collect_dicts(docs)

    ids = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in results.items()
    }
    retained_ids = Counter([*range(30), 1003, 1004, 1004, 1005, None, None])
    assert ids["language_id"] == retained_ids + Counter([100, 101, 1003])
    assert ids["near_dedup"] == retained_ids + Counter([101])
    assert ids["decontamination"] == retained_ids
    assert ids["mixing"].keys() <= retained_ids.keys() and ids["mixing"][0] == 3
    assert ids["token_output"] == ids["mixing"]
    assert all(
        to_multiset(rows).keys() <= input_rows
        for name, rows in results.items()
        if name != "token_output"
    )


def test_pipeline_handles_empty_corpus(tmp_path, capsys):
    write_part(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    write_part(tmp_path, "benchmark", ITEMS_SCHEMA, [])
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "token files")])
    assert "|0|0|" in capsys.readouterr().out.replace(" ", "")
