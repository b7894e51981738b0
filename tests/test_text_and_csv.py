"""Text and CSV files, read as tables and as streams."""

from eventlens.plans import io
from eventlens.sources.text import csv_rows, read_lines

# Made up for the test: line ends of both kinds, a lone carriage return and an unended last line.
TEXT = "a b\r\n\n  c\t\rd \nÄ\na b\nlast"
LINES = ["", "  c\t\rd ", "a b", "a b", "last", "Ä"]

# Made up for the test: quoting, missing and wrong fields, repeated and blank lines.
CSV = {
    "ann,./home,1": ("ann", "./home", 1),
    '"ann, jr",./home,2\r': ("ann, jr", "./home", 2),
    '"ann ""a""","./s?q=x,y",3': ('ann "a"', "./s?q=x,y", 3),
    " ann ,./home, 4": (" ann ", "./home", None),
    "ann,,5.5": ("ann", None, None),
    '"",./home,6': (None, "./home", 6),
    ",./home,99999999999999999999": (None, "./home", None),
    "ann": ("ann", None, None),
    "ann,./home,7,more,\"fields": ("ann", "./home", 7),
    "": None,
    "\r": None,
}


def put(folder, name: str, text: str) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())


def test_lines_end_at_newlines_only_in_tables_and_streams(spark, tmp_path):
    folder, out = tmp_path / "text", str(tmp_path / "out")
    put(folder, "a.txt", TEXT)
    assert sorted(r.value for r in read_lines(spark, str(folder)).collect()) == LINES
    assert sorted(r.value for r in io.collect_lines(spark, str(folder), out).collect()) == LINES
    put(folder, "b.txt", "new\n")
    put(folder, "c.txt", "")
    for _ in range(2):  # a run without new files adds nothing
        assert sorted(r.value for r in io.collect_lines(spark, str(folder), out, max_files=1).collect()) == sorted([*LINES, "new"])


def test_csv_fields_keep_their_text_and_bad_ones_are_null(spark, tmp_path):
    put(tmp_path / "csv", "clicks.csv", "\n".join(CSV) + "\n")
    rows = csv_rows(read_lines(spark, f"{tmp_path}/csv"), "user STRING, url STRING, ts BIGINT").collect()
    assert [tuple(r) for r in rows] == [row for row in CSV.values() if row]


def test_csv_clicks_are_counted_per_user(spark, tmp_path):
    put(tmp_path / "csv", "1.csv", "\n".join(CSV) + "\n")
    put(tmp_path / "csv", "2.csv", "ann,./home,1\nAnn,./home,1")
    counts = io.csv_click_counts(spark, f"{tmp_path}/csv")
    assert counts.columns == ["user", "cnt"]
    assert dict(map(tuple, counts.collect())) == {"ann": 5, "ann, jr": 1, 'ann "a"': 1, " ann ": 1, None: 0, "Ann": 1}
