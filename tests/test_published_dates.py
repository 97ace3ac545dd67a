"""Tables that readers see whole, and report files that read back as written."""

from datetime import date

from payrecon.sources.catalog_csv import read_catalog_csv, write_catalog_csv


def test_catalog_file_keeps_every_text(spark, scratch):
    texts = [" edge ", 'a "quoted" word', "two\nlines", "back\\slash", "a,b", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "Id bigint, Categoria string")
    write_catalog_csv(rows, f"{scratch}/catalog")
    back = {r.Id: r.Categoria for r in read_catalog_csv(spark, f"{scratch}/catalog").collect()}
    assert back == dict(enumerate(texts))
