import shutil

import pytest

from featurecast.llm import jobs, quality_rules
from featurecast.llm.model_files import load_model, save_model
from featurecast.runtime.scratch import materialize
from tests.llm.samples import collect_by_doc_id
from tests.support import run_cases_concurrently

CLASSIFIERS = (
    jobs.score_document_toxicity,
    jobs.score_document_quality,
    jobs.identify_document_languages,
)


@pytest.fixture
def unlabelled_dir(small_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("unlabelled")
    shutil.copy(f"{small_dir}/documents.parquet", directory)
    return str(directory)


def test_reloaded_classifiers_reproduce_scores_without_labels(
    spark, small_dir, unlabelled_dir, tmp_path
):
    def score_before_and_after_reload(job):
        trained_df = job(spark, small_dir, output_dir=str(tmp_path))
        return collect_by_doc_id(trained_df), collect_by_doc_id(
            job(spark, unlabelled_dir, models_dir=f"{tmp_path}/models")
        )

    for future in run_cases_concurrently(
        score_before_and_after_reload, CLASSIFIERS
    ).values():
        trained, reloaded = future.result()
        assert len({row.score for row in trained.values()}) > 1
        assert reloaded == trained


def test_saved_quality_rules_filter_a_stream(
    spark, small_dir, unlabelled_dir, tmp_path
):
    docs = jobs.read_texts(spark, small_dir)
    labels = jobs.read_labels(spark, small_dir, "quality")
    statistics = materialize(quality_rules.compute_rule_statistics(docs))
    rules = quality_rules.fit_quality_rules(statistics, labels)
    save_model(spark, f"{tmp_path}/rules.json", rules)

    stream_df = spark.readStream.schema(docs.schema).parquet(unlabelled_dir)
    filtered_df = stream_df.filter(load_model(spark, f"{tmp_path}/rules.json").keeps())
    writer = filtered_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/kept", checkpointLocation=f"{tmp_path}/offsets"
    ).awaitTermination()
    expected = collect_by_doc_id(docs.filter(rules.keeps()))
    assert 0 < len(expected) < docs.count()
    assert collect_by_doc_id(spark.read.parquet(f"{tmp_path}/kept")) == expected


def test_load_model_rejects_non_model_classes(spark, tmp_path):
    # Synthetic malicious payload, for testing only.
    (tmp_path / "model.json").write_text(
        '{"part": "Popen", "fields": {"args": "true"}}'
    )
    with pytest.raises(ValueError, match="other than a text model"):
        load_model(spark, f"{tmp_path}/model.json")
