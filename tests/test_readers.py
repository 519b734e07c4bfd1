"""Readers and loads: CSV quoting and rejects, JSON lines and JSON arrays."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from jobscope import datasets as ds
from jobscope.operators.clean import clean_json_members
from jobscope.functions.columns import json_text
from jobscope.sources.json_arrays import array_elements, text_to_braces
from jobscope.sources.readers import (load_csv_dataset, parse_json_records, read_json_arrays, stage_json_arrays,
                                      stage_json_records)
from jobscope.sources.store import TableStore


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def store_for(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="jobscope-store-"), prefix="readers_test")


def test_csv_quotes_newlines_rejects_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="jobscope-csv-")
    # header names differ from the columns on purpose: fields bind by position
    write(folder, "a.csv",
          '"x","y","z"\n'
          '"1","a, ""quoted""\nsecond line","NULL"\n'
          '"2"," pad ","a\\b"\n'
          '"3","","null"\n'
          '"4","too few"\n'
          '"5","b","c","too many"\n'
          '"6","Null","N/A"\n')
    table, result = load_csv_dataset(store_for(spark), ds.Dataset(
        "triples", "csv", "job_id", (("job_id", "text"), ("skill_abr", "text"), ("third", "text"))),
        folder)
    rows = sorted(tuple(r) for r in table.collect())
    assert rows == [("1", 'a, "quoted"\nsecond line', None), ("2", " pad ", "a\\b"),
                    ("3", None, None), ("6", "Null", "N/A")]
    assert (result.loaded, result.rejected) == (4, 2)
    # a narrow read of the loaded table sees the same rows
    assert table.select("job_id").count() == 4


def test_json_records_split_valid_and_invalid(spark):
    # made-up records for the test, one of them deliberately truncated
    records = spark.createDataFrame(
        [('{"company_id": 1, "industry": "A"}',), ('{"company_id": 2, "ind',), (None,),
         ('{"industry": "B"}',)], "record string")
    parsed = parse_json_records(records)
    assert parsed.where(F.col("raw_data").isNotNull()).count() == 2
    result = stage_json_records(store_for(spark), ds.COMPANY_INDUSTRIES, records)
    assert (result.loaded, result.rejected) == (2, 2)


def test_json_arrays_bare_and_empty(spark):
    folder = tempfile.mkdtemp(prefix="jobscope-json-")
    write(folder, "a.json", '[{"company_id": 1, "industry": "A"},\n {"company_id": null, "industry": "B"},'
                            '{"industry": "C"}, {"COMPANY_ID": 4, "industry": "D"}]')
    write(folder, "b.json", '{"company_id": "5", "industry": "E"}')
    write(folder, "c.json", "[]")
    rows = read_json_arrays(spark, folder, ds.COMPANY_INDUSTRIES.columns)
    assert rows.count() == 5
    typed = sorted(clean_json_members(rows, ds.COMPANY_INDUSTRIES).collect(),
                   key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in typed] == [(1, "A"), (5, "E"), (None, "B")]


def test_json_records_are_exactly_one_value(spark):
    # made-up records: text after the value, two values, a repeated member, an exponent
    records = spark.createDataFrame([('{"company_id": 1} junk',), ('{"company_id": 2}{"company_id": 3}',), ("",),
                                     ('{"company_id": 4, "company_id": 5, "zip_code": 1e3}',), ("null",)], "record string")
    docs = parse_json_records(records).where("raw_data IS NOT NULL")
    assert sorted(str(r[0]) for r in docs.select(json_text("raw_data", "zip_code")).collect()) == ["1000", "None"]


def test_files_with_an_outer_array(spark):
    folder = tempfile.mkdtemp(prefix="jobscope-arrays-")
    # made-up files, one of them deliberately cut off
    write(folder, "a.json", '[{"company_id": 1, "extra": [2]},\n {"company_id": null}, {"industry": "x"}]')
    write(folder, "b.json", '{"company_id": 3}')
    write(folder, "c.json", "[]")
    write(folder, "d.json", '[{"company_id": 4}, {"comp')
    result = stage_json_arrays(store_for(spark), ds.COMPANY_INDUSTRIES, folder)
    assert (result.loaded, result.rejected) == (4, 1)
    rows = spark.read.schema("raw_data variant").parquet(result.path).selectExpr("to_json(raw_data)").collect()
    assert sorted(r[0] for r in rows) == ['{"company_id":1,"extra":[2]}', '{"company_id":3}', '{"company_id":null}', '{"industry":"x"}']


def test_members_that_differ_in_case(spark):
    folder = tempfile.mkdtemp(prefix="jobscope-case-")
    write(folder, "a.json", '[{"company_id": 1}, {"COMPANY_ID": 2}]')
    result = stage_json_arrays(store_for(spark), ds.COMPANY_INDUSTRIES, folder)
    rows = spark.read.schema("raw_data variant").parquet(result.path).selectExpr("to_json(raw_data)").collect()
    assert sorted(r[0] for r in rows) == ['{"COMPANY_ID":2}', '{"company_id":1}']


def test_array_beyond_the_size_of_one_value(spark):
    folder = tempfile.mkdtemp(prefix="jobscope-large-")
    filler = "x" * 2000
    with open(os.path.join(folder, "a.json"), "w") as out:
        out.write("[" + ",".join(f'{{"company_id": {i}, "industry": "{filler}"}}' for i in range(70_000)) + "]")
    result = stage_json_arrays(store_for(spark), ds.COMPANY_INDUSTRIES, folder)
    assert (result.loaded, result.rejected) == (70_000, 0)


def test_large_arrays_are_read_in_parts(spark):
    # made-up documents with brackets, quotes and backslashes inside strings, and with nested members
    odd = ['},{"', "\\", '\\"}', "[{", "é\n", ""]
    docs = [{"company_id": i, "industry": odd[i % 6] * (i % 4), "hq": {"tags": [{"n": i}, "}"], "at": {}}} for i in range(300)]
    for indent in (None, 1):
        folder = tempfile.mkdtemp(prefix="jobscope-parts-")
        text = json.dumps(docs, indent=indent, ensure_ascii=False)
        file = write(folder, "a.json", text + "\n")
        size = os.path.getsize(file)
        for part_bytes in (37, 1000):
            assert text_to_braces(spark, file, part_bytes * 20).getNumPartitions() > 1
            found = array_elements(spark, file, size, part_bytes * 20).selectExpr("to_json(raw_data)").collect()
            assert sorted((json.loads(r[0]) for r in found), key=lambda d: d["company_id"]) == docs
        write(folder, "b.json", '{"company_id": 1000}')
        write(folder, "c.json", text[:-1])  # deliberately cut off
        result = stage_json_arrays(store_for(spark), ds.COMPANY_INDUSTRIES, folder, part_bytes=9000)
        assert (result.loaded, result.rejected) == (301, 1)
        rows = read_json_arrays(spark, folder, ds.COMPANY_INDUSTRIES.columns, part_bytes=9000)
        assert clean_json_members(rows, ds.COMPANY_INDUSTRIES).distinct().count() == 301


def test_large_arrays_that_are_malformed(spark):
    # made-up endings and elements that no array of documents has
    body = ",".join(f'{{"company_id": {i}}}' for i in range(50))
    for text, good in ((f"[{body}]", True), (f"[{body}", False), (f"[{body},]", False), (f"[{body}]}}", False), (f"[{body}] x", False),
                       (f"[{body} {body}]", False), (f"[{body},,{body}]", False), (f"[{body}, 5]", False), (f"[{body}],[{body}]", False)):
        file = write(tempfile.mkdtemp(prefix="jobscope-bad-"), "a.json", text)
        assert (array_elements(spark, file, len(text), 300) is not None) == good, text[-20:]


def test_number_text_has_no_exponent(spark):
    numbers = {"1e7": "10000000", "1e-7": "0.0000001", "-2.50e1": "-25", "1.5": "1.5", "0e3": "0", "1e21": "1000000000000000000000",
               "100": "100", "1.25E2": "125", '"1e7"': "1e7"}
    docs = spark.createDataFrame([(f'{{"v": {n}}}',) for n in numbers], "record string")
    found = parse_json_records(docs).select(json_text("raw_data", "v")).collect()
    assert [r[0] for r in found] == list(numbers.values())
