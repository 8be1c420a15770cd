"""Test the pipeline stages on a corpus with one injected case per stage, and every job on empty tables.

The abusive word is inserted into synthetic text as test data.
"""

import hashlib
import runpy

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from keyloom.jobs import get_module_jobs
from keyloom.llm import jobs
from keyloom.llm.tables import SCHEMAS, read_corpus_table
from keyloom.plans.lineage import Snapshot, scratch_folder
from tests.comparing import as_dict, as_multiset
from tests.llm.texts import CLASHING_NAMES, edge_case_rows, prose

JOBS = get_module_jobs(jobs)
NATIVE_JOBS = [
    jobs.document_licenses,
    jobs.boilerplate_lines,
    jobs.url_verdicts,
    jobs.benchmark_leaks,
]


def write_corpus(frame, output_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        frame(schema, tables.get(name, [])).coalesce(2).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_corpus(frame, tmp_path_factory) -> str:
    return write_corpus(frame, tmp_path_factory.mktemp("empty_corpus"))


def test_each_stage_drops_only_its_target_documents(spark, frame, tmp_path):
    clean = [(key, f"{prose(key)}\nSubscribe to issue {key} now") for key in range(40)]
    toxic = [(key, f"{prose(key)} idiot") for key in range(40, 60)]
    injected = [
        (60, "Subscribe to issue 7 now"),
        (61, prose(3)),
        (62, f"{prose(62)} {prose(500, 20)}"),
    ]
    data_dir = write_corpus(
        frame,
        tmp_path,
        documents=[
            (*row, None, "web", None)
            for row in [*clean, *toxic, *injected, *edge_case_rows()]
        ],
        labels=[(key, None, int(key >= 40)) for key in range(55)],
        benchmark=[(1, prose(500, 20))],
    )
    docs = read_corpus_table(spark, data_dir, "documents").withColumns(
        dict.fromkeys(CLASHING_NAMES, lit("extra"))
    )

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40, 60), [60], [61, -1, -2, -5, None], [62]]
    ):
        filtered = Snapshot(stage(spark, docs, data_dir)).rows
        assert filtered.dtypes == docs.dtypes
        assert as_multiset(docs.select("doc_id")) - as_multiset(
            filtered.select("doc_id")
        ) == {(doc_id,): 1 for doc_id in dropped_ids}
        docs = filtered
    assert as_dict(docs.filter("doc_id = 3").select("text", "n_chars")) == {
        prose(3): len(prose(3))
    }

    id_to_bytes = {rank: token for token, rank in jobs.load_corpus_ranks(spark).items()}
    texts = {
        (doc_id, (text or "").encode())
        for doc_id, text in as_multiset(docs.select("doc_id", "text"))
    }
    tokenised = corpus_pipeline.run(spark, data_dir)
    assert as_multiset(tokenised) == as_multiset(
        corpus_pipeline.tokenise(spark, docs, data_dir)
    )
    for row in tokenised.collect():
        text = b"".join(
            id_to_bytes[token] for token in np.frombuffer(row.packed_ids, "<u4")
        )
        assert row.decoded_sha256 == hashlib.sha256(text).hexdigest()
        texts.remove((row.doc_id, text))
    assert not texts


def test_run_on_empty_corpus_leaves_only_empty_result_in_scratch_folder(
    spark, empty_corpus
):
    before = set(scratch_folder(spark).names_in(""))
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
    assert len(set(scratch_folder(spark).names_in("")) - before) == 1


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_returns_no_rows_on_empty_tables_and_uses_scalable_plans(
    spark, empty_corpus, monkeypatch, job
):
    dfs, original_init = [], Snapshot.__init__
    monkeypatch.setattr(
        Snapshot,
        "__init__",
        lambda *args, **kwargs: dfs.append(args[1]) or original_init(*args, **kwargs),
    )
    dfs.append(job(spark, empty_corpus))
    assert dfs[-1].collect() == []

    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
    forbidden_operators = [
        "CartesianProduct",
        "NestedLoopJoin",
        *(["Python", "Arrow", "RDD"] if job in NATIVE_JOBS else []),
    ]
    assert [operator for operator in forbidden_operators if operator in plans] == []


def test_cli_lists_all_jobs(monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["keyloom.llm", "list"])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("keyloom.llm")
    assert [
        line.split("(")[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == list(JOBS) and len(JOBS) == 13
