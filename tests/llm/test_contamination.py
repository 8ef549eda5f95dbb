import random
import re
import tracemalloc
from itertools import product

import pytest

from tallyloom.llm import contamination, passages
from tallyloom.llm.contamination import drop_contaminated, find_contamination
from tallyloom.llm.passages import PassageIndex, MatchConfig
from tallyloom.staging import stage
from tests.compare import get_query_plan, collect_rows, table
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_edit_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (text_char != pattern_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def apply_random_edits(rng, text, n_edits):
    """Corrupt ``text`` with ``n_edits`` random substitutions, insertions and deletions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["x", "", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("tolerance", [MatchConfig(), MatchConfig(edit_rate=0.2, q=3)])
def test_candidate_filter_has_no_false_negatives(monkeypatch, tolerance):
    monkeypatch.setattr(passages, "HITS_AT_ONCE", 50)
    rng = random.Random(0)

    def generate_noise(length):
        return "".join(rng.choices("abc", k=length))

    items = [generate_noise(length) for length in (24, 30, 47, 64)] + ["a" * 40]
    texts = [
        generate_noise(rng.choice([0, 25]))
        + apply_random_edits(rng, rng.choice(items), rng.randrange(14))
        + generate_noise(rng.choice([0, 25]))
        for _ in range(150)
    ]
    distances = {
        (text_idx, item_idx): min_edit_distance(items[item_idx], text)
        for text_idx, text in enumerate(texts)
        for item_idx in range(5)
    }
    (matches,), min_edits = PassageIndex.of(items, tolerance).search(texts), {}
    for text_idx, item_idx, edits in sorted(
        zip(matches["text"], matches["item"], matches["edits"]), reverse=True
    ):
        min_edits[text_idx, item_idx] = edits
    assert min_edits == {
        pair: distance
        for pair, distance in distances.items()
        if distance <= tolerance.budgets(len(items[pair[1]]))
    }
    assert 30 < len(min_edits) < 150


def test_multi_passage_items_match_full_alignment_when_chunked(spark, monkeypatch):
    monkeypatch.setattr(passages, "CHARS_AT_ONCE", 100)
    rng = random.Random(1)
    items = ["".join(rng.choices("abcd", k=length)) for length in (9, 17, 23, 65, 230)]
    suffixes = (item[rng.randrange(len(item) // 20 + 1) ** 2 :] for item in items * 6)
    quotes = (
        apply_random_edits(rng, suffix, rng.randrange(len(suffix) // 6 + 1))
        for suffix in suffixes
    )
    rows = [(i, "z" * rng.randrange(100) + quote) for i, quote in enumerate(quotes)]
    expected = []
    for (doc_id, text), (item_id, item) in product(rows, enumerate(items)):
        last_start = max(len(item) - 64, 0)
        distances = [
            min_edit_distance(item[start : start + 64], text)
            for start in {*range(0, last_start, 16), last_start}
        ]
        if within_budget := [
            distance
            for distance in distances
            if distance <= MatchConfig().budgets(min(len(item), 64))
        ]:
            expected.append(
                (
                    doc_id,
                    item_id,
                    min(within_budget),
                    len(within_budget) / len(distances),
                )
            )
    result_df = find_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, enumerate(items))
    )
    assert (
        sorted(
            collect_rows(
                result_df.selectExpr("doc_id", "inline(leaks)").drop("start", "end")
            )
        )
        == expected
    )
    assert 10 < len(expected) < 30 and any(0 < row[-1] < 1 for row in expected)


def test_detects_short_items(spark):
    items = [
        "Who wrote the play Hamlet?",
        "中国的首都是哪里？",
        "你几岁？",
        "2 + 2 = ?",
        "Ω",
    ]
    item_ids_by_text = {
        "Quiz: WHO wrote the play 'Hamlet'": [0],
        "who wrote the play Hamlett": [0],
        "Who wrote the play Macbeth?": [],
        "他问中国的首都是哪里呢": [1],
        "请问你几岁了": [2],
        "so 2+2 is 4": [3],
        "in 1922 or 2+20": [],
        "5 ω": [4],
        "ωμέγα": [],
    }
    result_df = find_contamination(
        documents(spark, enumerate(item_ids_by_text)),
        table(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    assert (
        dict(collect_rows(result_df.select("text", "leaks.item_id")))
        == item_ids_by_text
    )


def test_20mb_benchmark_scans_documents_once(spark, task_metrics):
    benchmark_df = spark.range(160_000).selectExpr(
        "id AS item_id", "sha2(string(id), 512) AS text"
    )
    docs_df = stage(
        benchmark_df.filter("item_id % 1000 = 7").selectExpr(
            "item_id AS doc_id", "substr(text, 20) AS text"
        )
    )
    result_df = find_contamination(docs_df, benchmark_df).filter(
        "leaks.item_id = array(doc_id)"
    )
    assert (
        sum(
            task["Input Metrics"]["Records Read"]
            for task in task_metrics(result_df.collect)
        )
        == result_df.count()
        == 160
    )
    assert "Join" not in get_query_plan(result_df)


def test_peak_memory_is_bounded_for_large_text():
    item = generate_text("item", 20, "bb")
    index = PassageIndex.of([item], MatchConfig())
    text = generate_text(1, 1000) * 1000 + item
    tracemalloc.start()
    end_offsets = [end for matches in index.search([text]) for end in matches["end"]]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert max(end_offsets) == len(text) > 8e6 and peak_bytes < 30e6


def test_locates_reformatted_and_partial_quotes(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BENCHMARK_CHARS_PER_PASS", 300)
    long_item = generate_text("item", 60)
    eszett_item = "Die große Straße heißt bloß Weißer Fluß"
    rows = [
        (1, f"é — {long_item}!"),
        (2, f"{eszett_item.upper().replace(' ', ' | ')}."),
        (3, long_item[150:300]),
        (4, long_item[:40]),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        table(spark, BENCHMARK_SCHEMA, [(7, long_item), (8, eszett_item)]),
    )
    leaks = dict(collect_rows(result_df.select("doc_id", "leaks")))
    assert leaks[1] == [
        {
            "item_id": 7,
            "start": 4,
            "end": 4 + len(long_item),
            "edits": 0,
            "coverage": 1.0,
        }
    ]
    assert leaks[2] == [
        {
            "item_id": 8,
            "start": 0,
            "end": len(rows[1][1]) - 1,
            "edits": 0,
            "coverage": 1.0,
        }
    ]
    assert 0 < leaks[3][0]["coverage"] < 0.5 and leaks[4] == []


@pytest.mark.parametrize("chars_per_pass", [100, 10_000])
def test_handles_edge_case_rows(spark, monkeypatch, chars_per_pass):
    monkeypatch.setattr(contamination, "BENCHMARK_CHARS_PER_PASS", chars_per_pass)
    item = generate_text("item", 20, "bb")
    null_id_item = generate_text("unnamed", 20, "cc")
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (None, null_id_item), (2, None), (3, ""), (4, "Yes.")],
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "Eyes."),
        (None, "fine"),
        (4, "fine"),
        (4, "fine"),
    ]
    contaminated_rows = [
        (7, "Yes."),
        (None, item),
        (4, null_id_item),
        (5, item),
        (5, item),
        (6, f"{generate_text(1, 100_000)} {item}"),
    ]
    docs_df = add_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    contaminated_df = find_contamination(docs_df, benchmark_df).filter(
        "contaminated AND size(leaks) = 1"
    )
    assert sort_rows(
        collect_rows(contaminated_df.select("doc_id", "text"))
    ) == sort_rows(contaminated_rows)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and sort_rows(
        row[:2] for row in collect_rows(clean_df)
    ) == sort_rows(clean_rows)


def test_multi_pass_result_matches_single_pass(spark, monkeypatch):
    items = [(i, generate_text(i, 20)) for i in range(8)]
    docs_df = documents(spark, [(1, " ".join(text for _, text in items))])
    single_pass_rows = collect_rows(
        find_contamination(docs_df, table(spark, BENCHMARK_SCHEMA, items))
    )
    assert [leak["item_id"] for leak in single_pass_rows[0][-1]] == list(range(8))
    monkeypatch.setattr(contamination, "BENCHMARK_CHARS_PER_PASS", 500)
    assert (
        collect_rows(find_contamination(docs_df, table(spark, BENCHMARK_SCHEMA, items)))
        == single_pass_rows
    )


@pytest.mark.parametrize("apply", [find_contamination, drop_contaminated])
def test_documents_are_read_once_and_not_shuffled(spark, apply):
    result_df = apply(
        stage(documents(spark, [(1, generate_text(1, 40))])),
        table(spark, BENCHMARK_SCHEMA, [(1, generate_text(2, 40))]),
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (Scan|ArrowEvalPython|\w*Exchange)",
        get_query_plan(result_df),
        re.MULTILINE,
    )
    assert plan_nodes == ["Scan", "ArrowEvalPython"]


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_text(1, 40))]),
            table(spark, BENCHMARK_SCHEMA, []),
        ).count()
        == 1
    )
    assert find_contamination(
        documents(spark, []),
        table(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 40))]),
    ).isEmpty()
