"""The product table equals a plain search over all records, whatever the order of files."""

from __future__ import annotations

from catalog_analytics.streaming import products

HEADER = "id,dateAdded,dateUpdated,asins,brand,categories,primaryCategories,colors"

# Made-up files: s1 ties between files and lines, s2 comes late and older, an empty id, no id, a bad date, a copy.
FILES = {
    "b.csv": ["s1,2021-05-04T12:00:00Z,,,second,,,Red", "s2,2021-05-06T12:00:00Z,,,newer,,,", '"",2021-05-01T00:00:00Z,,,unnamed,"",,'],
    "c.csv": ["s1,2021-05-04T12:00:00Z,,,third,,,Red", ",2021-05-09T12:00:00Z,,,lost,,,", "s3,soon,,,never,,,", "s4,2021-05-04T23:30:00-02:00,u,a,x,k,p,c"],
    "a.csv": ["s1,2021-05-04T14:00:00+02:00,,,first,,,Red", "s1,2021-05-04T12:00:00Z,,,later line,,,Red", "s2,2021-05-02T12:00:00Z,,,older,,,"],
}


def test_current_rows_across_restarts(spark, tmp_path):
    (folder := tmp_path / "csv").mkdir()
    for name, lines in FILES.items():
        (folder / name).write_text("\n".join([HEADER, *lines]))
        products.start_products(spark, str(folder), str(tmp_path)).awaitTermination()
    expected = {
        ("s1", "2021-05-04", "first", None), ("s2", "2021-05-06", "newer", None), ("", "2021-05-01", "unnamed", ""), ("s4", "2021-05-05", "x", "k"),
    }
    for _ in range(2):
        rows = products.read_products(spark, str(tmp_path)).collect()
        assert len(rows) == 4 and {(r.id, r.day, r.brand, r.categories) for r in rows} == expected
        assert [(r.file_name, r.line_no, r.reason) for r in products.read_quarantine(spark, str(tmp_path)).collect()] == [("c.csv", 4, "bad_date")]
        products.compact(spark, str(tmp_path))
