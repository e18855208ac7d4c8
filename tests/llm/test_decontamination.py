"""Tests for benchmark decontamination. All questions and the people in them are fictional."""

from __future__ import annotations

from itertools import permutations

import pytest

from lobbyflow.llm import decontamination
from lobbyflow.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    with_contamination,
)
from lobbyflow.llm.queries import BENCHMARK, benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    create_corpus,
    create_documents,
    generate_text,
    select,
)

QUESTION_TEMPLATE = "{} walks {} {} to the market and meets {} there. How far has {} walked after going back home again?"
ITEM = QUESTION_TEMPLATE.format("Mia", "3", "km", "Tom", "Mia")
LONG_ITEM = generate_text(1, 60)
ITEMS = [
    (1, ITEM),
    (2, LONG_ITEM),
    (3, "who painted the blue door"),
    (4, "the end"),
    (5, None),
    (6, ""),
    (7, ITEM),
]


def get_contamination_results(
    spark, texts, items=ITEMS, config=ContaminationConfig()
) -> list[tuple]:
    result = with_contamination(
        create_corpus(spark, texts),
        create_documents(spark, items, BENCHMARK.schema),
        config,
    )
    return [row[2:] for row in sorted(result.collect())]


@pytest.mark.parametrize("session, filter_bits", [("spark", 27), ("strained_spark", 6)])
def test_flags_only_verbatim_and_template_matches(
    request, monkeypatch, session, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_ADDRESS_BITS", filter_bits)
    verbatim = (True, [1], 1.0, False)
    reworded = (True, [1], 1.0, True)
    clean = (False, [], 0.0, False)
    cases = {
        f"{generate_text(2, 20_000)}\n{ITEM}": verbatim,
        ITEM.lower().replace(" ", "\n"): verbatim,
        ITEM.upper().replace(" ", "!! "): verbatim,
        QUESTION_TEMPLATE.format("Ravi", "12", "miles", "Ana", "Ravi"): reworded,
        "Question "
        + QUESTION_TEMPLATE.format(
            "Mary Ann", "1,250.5", "feet", "Bo", "Mary Ann"
        ): reworded,
        QUESTION_TEMPLATE.format("Zoë", "twenty-five", "yards", "Bo", "Zoë")
        + ITEM[:20]: reworded,
        QUESTION_TEMPLATE.format("Ravi", "12", "miles", "Ana", "Ana"): clean,
        QUESTION_TEMPLATE.format("Ravi", "12", "miles", "Ana", "Bo"): clean,
        QUESTION_TEMPLATE.format("Ravi", "12", "miles", "Ravi", "Ravi"): clean,
        " ".join(LONG_ITEM.split()[10:25]): (True, [2], 0.25, False),
        " ".join(LONG_ITEM.split()[10:22]): clean,
        "So, who painted the blue door?": (True, [3], 1.0, False),
        "who painted the blue": clean,
        "door and that was the end": clean,
        **dict.fromkeys(EDGE_CASE_TEXTS, clean),
    }
    assert get_contamination_results(request.getfixturevalue(session), cases) == list(
        cases.values()
    )


def test_matches_template_instances_independently_and_tolerates_insertion(spark):
    two_instances = (
        QUESTION_TEMPLATE.format("Al", 1, "km", "Bo", "Al")
        + " "
        + QUESTION_TEMPLATE.format("Bo", 2, "km", "Cy", "Bo")
    )
    words = generate_text(3, 20).split()
    actual = get_contamination_results(
        spark,
        [two_instances, " ".join([*words[:10], "inserted", *words[10:]])],
        [*ITEMS, (8, " ".join(words))],
    )
    assert actual == [(True, [1], 1.0, True), (True, [8], 1.0, False)]


@pytest.fixture
def joined_rows(monkeypatch) -> list[int]:
    """Record the number of matching window pairs returned by each `_matches` call during the test."""
    counts = []
    original_matches = decontamination._matches

    def spy_matches(*args):
        matches_df = original_matches(*args)
        counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(decontamination, "_matches", spy_matches)
    return counts


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_shared_instruction_does_not_cause_join_explosion(
    request, session, joined_rows
):
    instruction = generate_text(4, 30)
    items = [
        (item_id, f"{instruction} {generate_text(item_id, 30)}")
        for item_id in range(100, 400)
    ]
    all_ids = [item_id for item_id, _ in items]
    cases = {
        f"{instruction} something else": (True, all_ids, 0.5, False),
        dict(items)[250]: (True, all_ids, 1.0, False),
        generate_text(250, 30): (True, [250], 0.5, False),
        " ".join(instruction.split()[:12]): (False, [], 0.0, False),
    }
    assert get_contamination_results(
        request.getfixturevalue(session), cases, items
    ) == list(cases.values())
    assert joined_rows[0] < 4 * len(items)


def test_grouping_same_template_items_reduces_join_rows_without_changing_results(
    spark, joined_rows
):
    names = ["Al", "Bo", "Cy", "Di", "Ed"]
    questions = [
        QUESTION_TEMPLATE.format(a, n, "km", b, a)
        for a, b in permutations(names, 2)
        for n in range(10)
    ]
    items = [
        (item_id, f"{generate_text(5, 20)} {question}")
        for item_id, question in enumerate(questions)
    ]
    words = items[77][1].lower().split()
    texts = [
        *(
            " ".join(words[start : start + length])
            for start in range(0, 30, 3)
            for length in (12, 13, len(words))
        ),
        QUESTION_TEMPLATE.format("Ravi", "12", "miles", "Ana", "Ravi"),
        QUESTION_TEMPLATE.format("Ravi", "12", "miles", "Ana", "Ana"),
    ]
    grouped, ungrouped = (
        get_contamination_results(
            spark, texts, items, ContaminationConfig(common_above=threshold)
        )
        for threshold in (2, len(items))
    )
    assert grouped == ungrouped
    assert 77 in grouped[2][1] and grouped[2][2] == 1.0
    assert 3 * joined_rows[0] < joined_rows[1]


@pytest.mark.parametrize(
    "count",
    [ContaminationConfig().common_above, ContaminationConfig().common_above + 1],
)
def test_flags_noun_substitution_regardless_of_similar_item_count(spark, count):
    question = "the farmer packs 12 boxes and fills each box with {0} so how many are left after he sells all his {0}"
    items = [
        (item_id, question.format("nut" + "s" * item_id)) for item_id in range(count)
    ]
    assert get_contamination_results(spark, [question.format("plums")], items) == [
        (True, list(range(count)), 20 / 22, False)
    ]


def test_items_with_shared_prefix_match_by_their_own_length_and_slots(spark):
    prefix = "{} carries the old basket {} km down the river and then waits for"
    suffixes = ["the ferry", "a boat", "Mia", "Tom", generate_text(6, 30)]
    items = [
        (item_id, f"{prefix.format('Mia', 3)} {suffix}")
        for item_id, suffix in enumerate(suffixes)
    ]
    words = prefix.format("Al", 5).split()
    texts = [
        " ".join(doc_words)
        for doc_words in ([*words, "Al"], [*words, "Bo"], words[:12], words[:10])
    ]
    grouped, ungrouped = (
        get_contamination_results(
            spark, texts, items, ContaminationConfig(common_above=threshold)
        )
        for threshold in (2, len(items))
    )
    assert grouped == ungrouped
    assert [row[1] for row in grouped] == [[0, 1, 2, 4], [0, 1, 3, 4], [0, 1, 2, 3], []]


@pytest.mark.parametrize(
    "leak", [ContaminationConfig(), ContaminationConfig(common_above=1)]
)
def test_flags_slot_heavy_item_on_full_template_match(spark, leak):
    items = [
        (1, "What is 15 percent of 240 dollars?"),
        (2, "What is 15 percent of 15 dollars?"),
        (3, "Add 3 km, 4 miles, 5 feet, 6 yards and 7 inches"),
        (4, "Paris, London, Rome, Berlin"),
    ]
    clean = (False, [], 0.0, False)
    cases = {
        "What is 20 percent of 300 dollars?": (True, [1], 1.0, True),
        "What is 20 percent of 20 dollars?": (True, [2], 1.0, True),
        "What is 20 percent of 300": clean,
        "Add 8 km, 9 miles, 1 foot, 2 yards and 3 inches": (True, [3], 1.0, True),
        "Add 8 km, 8 miles, 8 feet, 8 yards and 8 inches": clean,
        "Oslo 8 km, 9 hours, 1 day, 2 euros": clean,
        "Paris, London, Rome, Berlin": (True, [4], 1.0, False),
        "Al, Bo, Cy, Di": clean,
    }
    assert get_contamination_results(spark, cases, items, leak) == list(cases.values())


def test_handles_empty_benchmark_and_null_item_id(spark):
    assert get_contamination_results(spark, [ITEM], []) == [(False, [], 0.0, False)]
    assert get_contamination_results(spark, [ITEM], [(None, ITEM)]) == [
        (True, [], 1.0, False)
    ]


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (None, None)]
    docs = create_documents(
        spark, [(1, ITEM), (None, ITEM), (2, ITEM), (2, ITEM), *clean_rows]
    )
    clean_df = drop_contaminated(docs, create_documents(spark, ITEMS, BENCHMARK.schema))
    assert sorted(map(tuple, clean_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )


def test_job_matches_case_insensitive_substring_search(spark, large_sample_dir):
    expected = select(
        large_sample_dir,
        """WITH texts AS MATERIALIZED (SELECT doc_id, replace(lower(text), 'ß', 'ss') AS text FROM documents),
                items AS MATERIALIZED (SELECT item_id, replace(lower(text), 'ß', 'ss') AS item FROM benchmark)
           SELECT coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), [])
           FROM texts LEFT JOIN items ON contains(text, item)
           GROUP BY doc_id ORDER BY doc_id""",
    )
    actual = column(benchmark_leaks(spark, large_sample_dir), "item_ids")
    assert any(actual) and actual == [item_ids for [item_ids] in expected]
