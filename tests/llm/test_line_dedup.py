import random

import pyarrow as pa

from barflow.llm.line_dedup import remove_boilerplate_lines
from tests.llm.support import EDGE_CASE_ROWS, prose, table
from tests.support import get_executed_plan, values


def pages(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), host=pa.string())


def test_removes_line_only_when_its_frequency_within_host_exceeds_ratio(spark):
    def make_page(doc_id: int) -> str:
        return "\n".join(
            [" menu\r"] * (doc_id < 6)
            + [f"story {doc_id}", ""]
            + ["half"] * (doc_id < 5)
            + ["menu"] * (doc_id < 2)
        )

    rows = [(i, make_page(i), "a") for i in range(10)]
    rows += [(20, "menu\nstory", "b"), (21, "menu\nother story", "b")]
    rows += [(30 + i, "copied\narticle", "c") for i in range(5)]
    rows += [
        (40, "menu", None),
        (41, "menu\n1", None),
        (None, "menu\n2", None),
        (41, "menu\n1", None),
    ]
    cleaned_df = remove_boilerplate_lines(pages(spark, rows), "host", ratio=0.5)

    expected = [
        (i, f"story {i}\n" + "\nhalf" * (i < 5), (i < 6) + (i < 2)) for i in range(10)
    ]
    expected += [(doc_id, text, 0) for doc_id, text, host in rows if host in ("b", "c")]
    expected += [(40, "", 1), (41, "1", 1), (41, "1", 1), (None, "2", 1)]
    assert values(cleaned_df, "doc_id", "text", "n_removed_lines") == sorted(
        expected, key=repr
    )
    assert not any(
        keyword in get_executed_plan(cleaned_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    input_df = pages(spark, [(*row, "a") for row in EDGE_CASE_ROWS])
    assert values(
        remove_boilerplate_lines(input_df, "host").drop("n_removed_lines")
    ) == values(input_df)
    assert remove_boilerplate_lines(pages(spark, []), "host").isEmpty()


def test_removes_all_boilerplate_from_very_long_page(spark):
    rows = [
        (doc_id, "\n".join(f"line {i}\nown {doc_id} {i}" for i in range(20_000)), "a")
        for doc_id in range(3)
    ]
    cleaned_row = (
        remove_boilerplate_lines(pages(spark, rows), "host").where("doc_id = 1").first()
    )
    assert cleaned_row.text == "\n".join(f"own 1 {i}" for i in range(20_000))


def test_random_pages_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "\n".join(prose(rng, 1, rng.choice([3, 30, 300])) for _ in range(4))
        for _ in range(150)
    ]
    rows = [
        (i, rng.choice(texts), rng.choice(["a", "a", "b", None])) for i in range(300)
    ]
    expected = []
    for doc_id, text, host in rows:
        host_pages = [
            page_text.split("\n")
            for page_text in {
                other_text for _, other_text, other_host in rows if other_host == host
            }
        ]
        page_counts = {
            line: sum(line in page for page in host_pages) for line in text.split("\n")
        }
        retained_lines = [
            line
            for line in text.split("\n")
            if page_counts[line] < 3 or page_counts[line] / len(host_pages) <= 0.05
        ]
        expected.append((doc_id, "\n".join(retained_lines), 4 - len(retained_lines)))
    cleaned_df = remove_boilerplate_lines(pages(spark, rows), "host", ratio=0.05)
    assert sorted(values(cleaned_df, "doc_id", "text", "n_removed_lines")) == expected
