from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadspring.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
    mark_contaminated,
)
from leadspring.llm.queries import benchmark_contamination
from leadspring.llm.templates import with_template
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

BENCHMARK = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# These questions are synthetic test data.
WALK_TEMPLATE = (
    "{0} walks {2} {4} to school and meets {1} on the way. Later {5} carries the bag for another"
    " {3} {6}. How far does {0} walk in total?"
)
QUESTION = WALK_TEMPLATE.format("Anna", "Ben", "3.5", "two", "km", "Anna", "km")
SERIES = "Continue 2 3 5 7 11 13 17 19 23"
SHORT = "Which river runs through Vienna today?"
ESSAY = generate_text(77, 200)
HENS_TEMPLATE = "{0} brown hens lay {1} eggs. What does each of the {2} lay?"
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SERIES),
    (None, SHORT),
    (4, ESSAY),
    (5, None),
    (6, "no"),
]
ITEMS += [(7, HENS_TEMPLATE.format(4, 12, 4))]

# Maps each passage to (matched item ID, whether its parameters differ), or None for no match.
CASES = {
    QUESTION: (1, False),
    QUESTION.upper(): (1, False),
    QUESTION.title(): (1, False),
    QUESTION.lower().replace(" ", " |\n"): (1, False),
    WALK_TEMPLATE.format("Chloé", "Dev", "12", "1,250", "miles", "Chloé", "miles"): (
        1,
        True,
    ),
    WALK_TEMPLATE.format("Ben", "Anna", "7", "7", "km", "Ben", "km"): (1, True),
    WALK_TEMPLATE.format("Chloé", "Dev", "12", "9", "miles", "Eli", "miles"): None,
    WALK_TEMPLATE.format("Chloé", "Chloé", "12", "9", "miles", "Chloé", "miles"): None,
    WALK_TEMPLATE.format("Chloé", "Dev", "12", "9", "miles", "Chloé", "hours"): None,
    WALK_TEMPLATE.format(
        "Eli", "Dev", "two hundred forty-five", "3/4", "m", "Eli", "m"
    ): (1, True),
    HENS_TEMPLATE.format("Twenty-five", "1.5 million", "twenty-five"): (7, True),
    HENS_TEMPLATE.format("Twenty-five", "1.5 million", "twenty-six"): None,
    "Dev walks 4 miles to school and meets nobody, as it is a holiday.": None,
    SERIES: (2, False),
    "Continue 1 2 3 4 5 6 7 8 9": None,
    SHORT.replace("Vienna", "Paris"): (None, True),
    " ".join(ESSAY.split()[50:63]): (4, False),
    " ".join(ESSAY.split()[50:59]): None,
    "no": None,
}


def test_parameters_become_typed_placeholders(spark):
    text = F.lit("If Zoë pays $1,200.50 for three 5kg BOXES, what's 10%?")
    [row] = with_template(spark.range(1), text).collect()
    assert " ".join(row.template) == (
        "if <name> pays <unit> <number> for <number> <number> <unit> boxes what s <number> <unit>"
    )


def test_multiword_number_becomes_single_placeholder(spark):
    templates = {
        "Twenty-Five hens lay 1.5 million": "<number> hens lay <number>",
        "two thousand six hundred\nforty five tents at 10:30": "<number> tents at <number>",
        "sixty-sixes, tenth, one two, zero": "<number> sixes tenth <number> <number> <number>",
        "from one hundred and two hundred": "from <number> and <number>",
        "one million " * 50_000: "<number>",
    }
    rows = with_template(
        make_documents_df(spark, enumerate(templates)), F.col("text")
    ).collect()
    assert [" ".join(row.template) for row in sorted(rows)] == list(templates.values())


@pytest.mark.parametrize("broadcast_windows", [0, 10_000])
def test_matches_items_with_consistent_parameter_substitution(spark, broadcast_windows):
    rows = [
        (n, f"{generate_text(n, 30)} then {text} so {generate_text(-n, 9)}")
        for n, text in enumerate(CASES)
    ]
    matches_df = find_contamination(
        make_documents_df(spark, rows + make_edge_case_rows()),
        make_df(spark, ITEMS, BENCHMARK),
        MatchSettings(broadcast_windows=broadcast_windows),
    )
    expected = [(n, *match) for n, match in enumerate(CASES.values()) if match]
    assert to_multiset(matches_df.drop("coverage")) == to_multiset(expected)


@pytest.mark.parametrize("broadcast_windows", [0, 10_000])
def test_matches_placeholder_heavy_items_by_template(spark, broadcast_windows):
    # These questions are synthetic test data.
    race = "{} walks {} km in two hours. {} walks 5 {} in 90 minutes. Who is faster?"
    sums = "Add {} 2 3 4 to 5 6 {} 8 then 9 10 11 {} and 13 14 15 16 plus 17 {} 19 20 21 22 23 24"
    fruit = "Anna has 3 apples, {} 5, Carl 7 and Dan 9."
    items = [
        race.format("Anna", 3.5, "Ben", "km"),
        sums.format(1, 7, 12, 18),
        fruit.format("Ben"),
    ]
    cases = {
        race.format("Anna", 3.5, "Ben", "km"): (0, 1.0, False),
        race.format("Anna", 3.5, "Tom", "km"): (0, 1.0, True),
        race.format("Eli", 12, "Tom", "km"): (0, 1.0, True),
        race.format("Tom", 12, "Tom", "km"): None,
        race.format("Eli", 12, "Tom", "miles"): None,
        sums.format(31, 37, 42, 48): (1, 1.0, True),
        fruit.format("Tom"): (2, 1.0, True),
        " ".join(map(str, range(100, 20_000))): None,
    }
    rows = [
        (n, f"{generate_text(n, 30)} then {text} so {generate_text(-n, 9)}")
        for n, text in enumerate(cases)
    ]
    matches_df = find_contamination(
        make_documents_df(spark, rows),
        make_df(spark, enumerate(items), BENCHMARK),
        MatchSettings(broadcast_windows=broadcast_windows),
    )
    assert to_multiset(matches_df) == to_multiset(
        (n, *match) for n, match in enumerate(cases.values()) if match
    )


@pytest.mark.parametrize("broadcast_windows", [0, 10_000])
def test_short_items_match_only_whole_lines_or_sentences(spark, broadcast_windows):
    # These questions are synthetic test data.
    items = [
        (1, "What is 127 * 46?"),
        (1, "What is 127 * 46?"),
        (2, "no"),
        (3, "Halve 3.5. Why?"),
    ]
    cases = {
        "What is 127 * 46?": 1,
        f"{generate_text(1, 20)}. WHAT is  127*46? What is 127 * 46? {generate_text(2, 20)}": 1,
        "Exercises\r\n  what is 127 * 46\r\nSolutions": 1,
        "What is 127 + 46?": None,
        "What is 127 * 46.5?": None,
        "no": 2,
        "There is no answer.": None,
        "Listen! Halve 3.5.\nWhy? Try it.": 3,
        "Halve 3.5. Try it. Why?": None,
    }
    matches_df = find_contamination(
        make_documents_df(spark, [*enumerate(cases), *make_edge_case_rows()]),
        make_df(spark, [*items, (4, None), (5, " ")], BENCHMARK),
        MatchSettings(broadcast_windows=broadcast_windows),
    )
    assert to_multiset(matches_df) == to_multiset(
        (n, item_id, 1.0, False) for n, item_id in enumerate(cases.values()) if item_id
    )


def test_template_instances_in_same_document_match_independently(spark):
    first = WALK_TEMPLATE.format("Chloé", "Dev", "12", "9", "miles", "Chloé", "miles")
    second = WALK_TEMPLATE.format("Dev", "Eli", "1", "2", "feet", "Dev", "feet")
    docs = make_documents_df(spark, [(1, f"{first} {second} {SERIES[:-3]}")])
    [row] = mark_contaminated(docs, make_df(spark, ITEMS, BENCHMARK)).collect()
    assert row[3:] == (True, 2, 1, 1.0, True)


def test_drop_contaminated_preserves_clean_rows(spark):
    contaminated_rows = [
        (None, QUESTION),
        (905, QUESTION),
        (905, QUESTION),
        (7, f"{generate_text(7, 50_000)} {SHORT}"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, make_edge_case_rows() + contaminated_rows)
    )
    clean_df = drop_contaminated(
        docs, with_clashing_columns(make_df(spark, ITEMS, BENCHMARK))
    )
    assert to_multiset(clean_df) == to_multiset(
        with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    )


def test_empty_tables(spark):
    assert mark_contaminated(
        make_documents_df(spark, []), make_df(spark, ITEMS, BENCHMARK)
    ).isEmpty()
    docs = make_documents_df(spark, [(1, QUESTION)])
    assert to_multiset(
        drop_contaminated(docs, make_df(spark, [], BENCHMARK))
    ) == to_multiset(docs)


def test_report_matches_naive_substring_search(spark, data_dir):
    def read_normalized_texts(table: str) -> dict[int, str]:
        ids, texts = pq.read_table(data_dir / "sf0.01" / f"{table}.parquet").columns[:2]
        normalized = (
            " ".join(re.findall(r"\w+", text.casefold())) for text in texts.to_pylist()
        )
        return dict(zip(ids.to_pylist(), normalized))

    items = read_normalized_texts("benchmark").values()
    contaminated_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    report = benchmark_contamination(spark, str(data_dir / "sf0.01")).collect()
    assert (
        contaminated_ids
        and {row.doc_id for row in report if row.contaminated} == contaminated_ids
    )
