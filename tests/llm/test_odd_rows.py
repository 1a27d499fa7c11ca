"""Tests for all operators on nulls, duplicate rows and IDs, column conflicts and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

import corpus_pipeline as pipeline
from tagtally.llm.decontamination import find_overlap
from tagtally.llm.html.extraction import extract_text
from tagtally.llm.mixing import MixPlan
from tagtally.llm.pii.detection import (
    default_span_model,
    find_personal_data,
    redact_personal_data,
)
from tagtally.llm.quality import assess_quality, keep_quality
from tagtally.llm.queries import RECIPE, URL_RULES, toxicity_model
from tagtally.llm.simhash import near_duplicate_groups
from tagtally.llm.token_counts import count_tokens
from tagtally.llm.toxicity.scoring import score_toxicity
from tagtally.llm.url_filter import classify_urls, keep_allowed
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_multiset, rows

FIRST, SECOND, THIRD = (generate_prose(Random(seed), 60) for seed in range(3))
ODD_ROWS = [
    (1, FIRST, "web", "http://a.net/es/"),
    (1, FIRST, "web", "http://a.net/es/"),
    (1, SECOND, "web", "http://a.com/"),
    (None, FIRST, "web", None),
    (None, THIRD, "web", ""),
    (2, None, None, "http://a.net/"),
    (3, "", "web", "http://a.org/"),
]
IDS = [row[0] for row in ODD_ROWS]

# For each annotation operator: a SQL expression over its result and the expected value per row.
ANNOTATION_CASES = {
    "quality": ("kept", [True] * 5 + [False] * 2),
    "toxicity": ("score < 0.5", [True] * 7),
    "token_counts": ("n_tokens > 0", [True] * 5 + [False] * 2),
    "personal_data": ("size(spans)", [0] * 7),
    "near_duplicates": ("component_id", [1, 1, 1, 1, None, 2, 2]),
    "overlap": ("n_hit", [0, 0, 60, 0, 0, 0, 0]),
    "html": ("text = ''", [False] * 5 + [True] * 2),
    "urls": (
        "verdict",
        ["block", "block", "allow", "allow", "allow", "block", "allow"],
    ),
    "mix": ("taken", [60] * 5 + [0] * 2),
    "token_output": ("n_tokens = 1", [False] * 5 + [True] * 2),
}
# For each filter operator: the indices in ODD_ROWS of the rows it should return.
FILTER_CASES = {
    "keep_quality": [0, 1, 2, 3, 4],
    "redact": [0, 1, 2, 3, 4, 5, 6],
    "keep_allowed": [2, 3, 4, 6],
    "remove_toxic": [0, 1, 2, 3, 4, 5, 6],
    "remove_near_duplicates": [0, 2, 4, 5],
    "remove_contaminated": [0, 1, 3, 4, 5, 6],
    "mix_sources": [0, 1, 2, 3, 4],
}


@pytest.fixture(scope="module")
def operators(spark, tmp_path_factory) -> dict:
    data_dir = str(tmp_path_factory.mktemp("odd"))
    labels = with_conflicting_columns(
        table(spark, "doc_id long, toxic int", [(1, 0), (2, 1)])
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    benchmark = table(spark, "item_id long, text string", [(1, SECOND)])
    with_conflicting_columns(benchmark).write.parquet(f"{data_dir}/benchmark.parquet")
    span_model = default_span_model(spark)
    stages = {
        stage.__name__: lambda docs, stage=stage: stage(spark, docs, data_dir)
        for _, stage in pipeline.STAGES
    }
    return stages | {
        "quality": assess_quality,
        "toxicity": lambda docs: score_toxicity(docs, toxicity_model(docs, labels)),
        "token_counts": count_tokens,
        "personal_data": lambda docs: find_personal_data(docs, span_model),
        "near_duplicates": near_duplicate_groups,
        "overlap": lambda docs: find_overlap(docs, benchmark),
        "html": extract_text,
        "urls": lambda pages: classify_urls(pages, URL_RULES),
        "mix": lambda docs: MixPlan(docs, RECIPE).usage(),
        "token_output": stages["encode_tokens"],
        "keep_quality": keep_quality,
        "redact": lambda docs: redact_personal_data(docs, span_model),
        "keep_allowed": lambda pages: keep_allowed(pages, URL_RULES),
    }


@pytest.fixture(scope="module", params=[len(ODD_ROWS), 0], ids=["odd", "empty"])
def started(request, spark, operators):
    """Yield a DataFrame with document and page columns, its row count and a future per operator."""
    input_df = table(
        spark, "doc_id long, text string, source string, url string", ODD_ROWS
    )
    input_df = with_conflicting_columns(
        input_df.selectExpr("*", "doc_id AS page_id", "text AS html")
    )
    input_df = input_df if request.param else input_df.limit(0)
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            name: pool.submit(operators[name], input_df)
            for name in ANNOTATION_CASES | FILTER_CASES
        }
        yield input_df, request.param, futures


@pytest.mark.parametrize("name", ANNOTATION_CASES)
def test_every_row_is_annotated(started, name):
    _, n_rows, futures = started
    result, (expression, expected) = futures[name].result(), ANNOTATION_CASES[name]
    assert not {"a.b", "page", "document"} & set(result.columns)
    assert collect_multiset(
        result.selectExpr(f"{result.columns[0]} AS id", f"{expression} AS value")
    ) == rows(*zip(IDS[:n_rows], expected))


@pytest.mark.parametrize("name", FILTER_CASES)
def test_filters_preserve_all_input_columns(started, name):
    input_df, n_rows, futures = started
    result = futures[name].result()
    assert result.dtypes == input_df.dtypes
    actual = result.collect()
    assert rows(*(row[:4] for row in actual)) == rows(
        *(ODD_ROWS[i] for i in FILTER_CASES[name][:n_rows])
    )
    assert all(
        row[column] == {"own": 1}
        for row in actual
        for column in CONFLICTING_COLUMN_NAMES
    )
