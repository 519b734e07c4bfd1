"""Typed tables from raw tables: one filter and one projection per dataset.

None of these trims, re-cases, fills gaps or removes duplicates; repeated
rows and repeated keys stay.  Each is a single narrow stage (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope import datasets as ds
from jobscope.functions.columns import convert, json_member_present, json_text, null_tokens, variant_text


def clean_csv_dataset(raw: DataFrame, spec: ds.Dataset) -> DataFrame:
    """Typed rows of a CSV-born dataset: drop rows without a key, convert every column.

    ``raw`` holds the dataset's text columns as loaded (null tokens may still be
    present; they are turned into NULL here as well)."""
    text = {name: null_tokens(F.col(name)) for name in spec.columns}
    return raw.where(text[spec.key].isNotNull()).select(
        *[convert(kind, text[name], name).alias(name) for name, kind in spec.fields]
    )


def clean_json_dataset(docs: DataFrame, spec: ds.Dataset, doc_column: str = "raw_data") -> DataFrame:
    """Typed rows of a JSON-born dataset from parsed documents (a variant column).

    Keeps documents with a top-level member named exactly like the key, even when
    its value is JSON null (such a row has a NULL key and joins nothing)."""
    doc = F.col(doc_column)
    return docs.where(json_member_present(doc, spec.key)).select(
        *[convert(kind, json_text(doc, name), name).alias(name) for name, kind in spec.fields]
    )


def clean_json_members(rows: DataFrame, spec: ds.Dataset) -> DataFrame:
    """Typed rows from documents read as one variant column per top-level member
    (SQL NULL when absent, variant null when JSON null), as the JSON array reader
    gives them."""
    present = F.col(spec.key).isNotNull()
    return rows.where(present).select(
        *[convert(kind, variant_text(name), name).alias(name)
          for name, kind in spec.fields]
    )


def clean_dataset(raw: DataFrame, spec: ds.Dataset) -> DataFrame:
    if spec.source == "csv":
        return clean_csv_dataset(raw, spec)
    return clean_json_dataset(raw, spec)


def clean_job_postings(raw: DataFrame) -> DataFrame:
    return clean_csv_dataset(raw, ds.JOB_POSTINGS)


def clean_benefits(raw: DataFrame) -> DataFrame:
    return clean_csv_dataset(raw, ds.BENEFITS)


def clean_employee_counts(raw: DataFrame) -> DataFrame:
    return clean_csv_dataset(raw, ds.EMPLOYEE_COUNTS)


def clean_job_skills(raw: DataFrame) -> DataFrame:
    return clean_csv_dataset(raw, ds.JOB_SKILLS)


def clean_companies(docs: DataFrame) -> DataFrame:
    return clean_json_dataset(docs, ds.COMPANIES)


def clean_company_industries(docs: DataFrame) -> DataFrame:
    return clean_json_dataset(docs, ds.COMPANY_INDUSTRIES)


def clean_company_specialities(docs: DataFrame) -> DataFrame:
    return clean_json_dataset(docs, ds.COMPANY_SPECIALITIES)


def clean_job_industries(docs: DataFrame) -> DataFrame:
    return clean_json_dataset(docs, ds.JOB_INDUSTRIES)


# Reference SQL (DuckDB) for the typed tables, over views named like the input
# tables.  Tests compare the Spark jobs with it; each report's reference SQL
# builds on these.

def _duck_text(c: str) -> str:
    return f"CASE WHEN {c} IN ('NULL', 'null', '') THEN NULL ELSE {c} END"


def _duck_integer(c: str) -> str:
    return f"CAST(CAST(trim({c}) AS DECIMAL(38,0)) AS BIGINT)"


def _duck_convert(kind: str, c: str) -> str:
    if kind == ds.TEXT:
        return c
    if kind == ds.INTEGER:
        return _duck_integer(c)
    if kind == ds.DOUBLE:
        return f"CAST({c} AS DOUBLE)"
    if kind == ds.EPOCH_MS:
        return f"make_timestamp({_duck_integer(c)} * 1000)"
    if kind == ds.FLAG:
        return f"CASE WHEN {c} = '1.0' THEN true WHEN {c} = '0.0' THEN false END"
    if kind == ds.BOOLEAN:
        t = f"lower(trim({c}))"
        return (f"CASE WHEN {c} IS NULL THEN NULL "
                f"WHEN {t} IN ('1','t','true','y','yes','on') THEN true "
                f"WHEN {t} IN ('0','f','false','n','no','off') THEN false "
                f"ELSE error('not a boolean: ' || {c}) END")
    raise ValueError(kind)


def typed_table_duckdb(spec: ds.Dataset) -> str:
    """DuckDB SELECT giving the typed rows of ``spec`` from its input table."""
    if spec.source == "csv":
        cols = ", ".join(f"{_duck_convert(kind, _duck_text(name))} AS {name}"
                         for name, kind in spec.fields)
        return f"SELECT {cols} FROM {spec.name} WHERE {_duck_text(spec.key)} IS NOT NULL"
    cols = ", ".join(f"{_duck_convert(kind, f'json_extract_string(doc, {chr(39)}$.{name}{chr(39)})')} AS {name}"
                     for name, kind in spec.fields)
    docs = f"SELECT CASE WHEN json_valid(raw_data) THEN raw_data END AS doc FROM {spec.name}"
    return f"SELECT {cols} FROM ({docs}) WHERE json_exists(doc, '$.{spec.key}')"


TYPED_TABLES_DUCKDB = {spec.name: typed_table_duckdb(spec) for spec in ds.ALL}


def with_typed_duckdb(**aliases: str) -> str:
    """A WITH clause binding each alias to a typed table, e.g. jp='job_postings'."""
    return "WITH " + ", ".join(f"{alias} AS ({TYPED_TABLES_DUCKDB[name]})"
                               for alias, name in aliases.items())
