"""Tests for benchmark contamination detection. The questions are synthetic."""

from __future__ import annotations

from footwatch.llm import decontamination, queries
from footwatch.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import Writer, make_documents, with_clashing_columns

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school and then {1} joins {5} for {3} more. Later {6} walks the {7} {4} "
    "back alone. How far does {8} walk in all?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", "Ann", 3, 2, "miles", "him", "Tom", 3, "Tom"
)
SHORT_ITEM = "name the deepest lake on earth"


def make_benchmark(spark, *texts):
    items = spark.createDataFrame(enumerate(texts), "item_id long, text string")
    return with_clashing_columns(items)


def collect_leaks(spark, texts, items):
    docs = with_clashing_columns(make_documents(spark, texts))
    return sorted(
        find_contamination(docs, items)
        .select("doc_id", "item_id", "verbatim")
        .collect()
    )


def test_detects_copies_regardless_of_case_spacing_and_parameters(spark):
    writer = Writer(1)
    texts = [
        f"{writer.text(30)} {BENCHMARK_ITEM} {writer.text(30)}",
        BENCHMARK_ITEM.upper().replace(" ", "!!\n"),
        f"{writer.text(150_000)} {BENCHMARK_ITEM.split(' back')[0]}",
        QUESTION_TEMPLATE.format(
            "Mia", "Raj", "12.5", "four", "km", "her", "Mia", "12.5", "Mia"
        ),
        QUESTION_TEMPLATE.format(
            "Tom", "Ann", 9, 7, "yards", "him", "Tom", 9, "Tom"
        ).lower(),
    ]
    expected = [(0, 0, True), (1, 0, True), (2, 0, True), (3, 0, False), (4, 0, False)]
    assert (
        collect_leaks(spark, enumerate(texts), make_benchmark(spark, BENCHMARK_ITEM))
        == expected
    )


def test_slots_match_multiword_names_and_numbers(spark):
    def make_question(
        name: str, second_name: str, number: str, second_number: str
    ) -> str:
        values = (
            name,
            "Raj Patel",
            number,
            "two hundred",
            "km",
            "her",
            name,
            second_number,
            second_name,
        )
        return QUESTION_TEMPLATE.format(*values)

    multiword_item = make_question(
        "Mary Jane", "Mary Jane", "twenty-five", "twenty five"
    )
    texts = [
        f"Question {multiword_item}",
        BENCHMARK_ITEM,
        make_question("Mary Jane", "Mary Lou", "twenty-five", "twenty-five"),
        make_question("Mary Jane", "Mary Jane", "twenty-five", "thirty-five"),
        "How tall is Mount Kenya in feet?",
    ]
    items = make_benchmark(
        spark, BENCHMARK_ITEM, multiword_item, "How tall is Everest in metres?"
    )
    expected = [(0, 0, False), (0, 1, True), (1, 0, True), (1, 1, False)]
    # Texts with inconsistent slot values are not variants of the first item, but they match much
    # of the second verbatim.
    expected += [(2, 1, True), (3, 1, True), (4, 2, False)]
    assert collect_leaks(spark, enumerate(texts), items) == expected


def test_matches_units_attached_to_numbers(spark):
    def make_question(number: str, second_number: str, unit: str) -> str:
        question = QUESTION_TEMPLATE.format(
            "Mia", "Raj", number, 4, unit, "her", "Mia", second_number, "Mia"
        )
        return question.replace(f" {unit} ", f"{unit} ")

    texts = [
        BENCHMARK_ITEM.replace(" miles", "miles"),
        make_question("2.5", "2.5", "KM"),
        make_question("5", "8", "km"),
    ]
    texts += ["what is the price of 9 pounds", "what is the price of 9kgx"]
    items = make_benchmark(spark, BENCHMARK_ITEM, "What is the price of 2kg?")
    assert collect_leaks(spark, enumerate(texts), items) == [
        (0, 0, True),
        (1, 0, False),
        (3, 1, False),
    ]


def test_ignores_inconsistent_slots_and_short_overlaps(spark):
    texts = [
        QUESTION_TEMPLATE.format("Mia", "Raj", 5, 4, "km", "her", "Eve", 5, "Lou"),
        QUESTION_TEMPLATE.format("Mia", "Mia", 5, 4, "km", "her", "Mia", 5, "Mia"),
        QUESTION_TEMPLATE.format("Mia", "Raj", 5, 4, "km", "her", "Mia", 8, "Mia"),
        " ".join(BENCHMARK_ITEM.split()[:12]),
        " ".join(map(str, range(100, 130))),
    ]
    items = make_benchmark(spark, BENCHMARK_ITEM, " ".join(map(str, range(20))))
    assert collect_leaks(spark, enumerate(texts), items) == []


def test_handles_short_null_and_duplicate_rows_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 1)
    items = make_benchmark(
        spark, None, "", "the deepest lake", SHORT_ITEM, SHORT_ITEM, Writer(2).text(300)
    )
    texts = [
        (1, None),
        (2, ""),
        (3, f"Quiz: {SHORT_ITEM}!"),
        (3, SHORT_ITEM),
        (None, SHORT_ITEM),
        (4, SHORT_ITEM[5:]),
    ]
    assert collect_leaks(spark, texts, items.union(items)) == [
        (3, 3, True),
        (3, 4, True),
    ]


def test_drops_only_contaminated_rows_and_handles_empty_inputs(spark):
    docs = with_clashing_columns(
        make_documents(spark, [(1, BENCHMARK_ITEM), (2, None), (3, "x"), (3, "x")])
    )
    clean_df = drop_contaminated(docs, make_benchmark(spark, BENCHMARK_ITEM))
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 3]
    assert drop_contaminated(docs, make_benchmark(spark)).count() == 4
    assert collect_leaks(spark, [], make_benchmark(spark, BENCHMARK_ITEM)) == []


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    docs = queries.read_table(spark, folder, "documents").collect()
    items = queries.read_table(spark, folder, "benchmark").collect()
    actual = (
        queries.benchmark_leaks(spark, folder)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert dict(actual) == {
        doc.doc_id: any(item.text.casefold() in doc.text.casefold() for item in items)
        for doc in docs
    }
