"""The eight job-market datasets: their raw layout and their typed columns.

A dataset spec names the raw columns (CSV) or document members (JSON), the
key a typed row must carry, and how each typed column is derived.  The
loading and cleaning code is written once over these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

# Conversion kinds used in typed tables.
TEXT = "text"          # passed through unchanged
INTEGER = "integer"    # the integer rule (exact decimal, rounded half away from zero)
DOUBLE = "double"      # floating point
EPOCH_MS = "epoch_ms"  # integer rule, milliseconds after 1970-01-01, timestamp without zone
FLAG = "flag"          # exactly "1.0" is true, "0.0" is false, anything else null
BOOLEAN = "boolean"    # general text-to-boolean, failing on unknown text


@dataclass(frozen=True)
class Dataset:
    name: str
    source: str                              # "csv" or "json"
    key: str                                 # column or member a typed row must have
    fields: tuple[tuple[str, str], ...]      # (name, kind) in typed column order

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]


JOB_POSTINGS = Dataset(
    "job_postings", "csv", "job_id",
    (
        ("job_id", INTEGER), ("company_name", TEXT), ("title", TEXT), ("description", TEXT),
        ("max_salary", DOUBLE), ("med_salary", DOUBLE), ("min_salary", DOUBLE),
        ("pay_period", TEXT), ("formatted_work_type", TEXT), ("location", TEXT),
        ("applies", INTEGER), ("original_listed_time", EPOCH_MS), ("remote_allowed", FLAG),
        ("views", INTEGER), ("job_posting_url", TEXT), ("application_url", TEXT),
        ("application_type", TEXT), ("expiry", EPOCH_MS), ("closed_time", EPOCH_MS),
        ("formatted_experience_level", TEXT), ("skills_desc", TEXT), ("listed_time", EPOCH_MS),
        ("posting_domain", TEXT), ("sponsored", FLAG), ("work_type", TEXT), ("currency", TEXT),
        ("compensation_type", TEXT),
    ),
)

BENEFITS = Dataset(
    "benefits", "csv", "job_id",
    (("job_id", INTEGER), ("inferred", BOOLEAN), ("type", TEXT)),
)

EMPLOYEE_COUNTS = Dataset(
    "employee_counts", "csv", "company_id",
    (("company_id", INTEGER), ("employee_count", INTEGER), ("follower_count", INTEGER),
     ("time_recorded", EPOCH_MS)),
)

JOB_SKILLS = Dataset(
    "job_skills", "csv", "job_id",
    (("job_id", INTEGER), ("skill_abr", TEXT)),
)

COMPANIES = Dataset(
    "companies", "json", "company_id",
    (
        ("company_id", INTEGER), ("name", TEXT), ("description", TEXT), ("company_size", INTEGER),
        ("state", TEXT), ("country", TEXT), ("city", TEXT), ("zip_code", TEXT),
        ("address", TEXT), ("url", TEXT),
    ),
)

COMPANY_INDUSTRIES = Dataset(
    "company_industries", "json", "company_id",
    (("company_id", INTEGER), ("industry", TEXT)),
)

COMPANY_SPECIALITIES = Dataset(
    "company_specialities", "json", "company_id",
    (("company_id", INTEGER), ("speciality", TEXT)),
)

JOB_INDUSTRIES = Dataset(
    "job_industries", "json", "job_id",
    (("job_id", INTEGER), ("industry_id", TEXT)),
)

ALL = (
    JOB_POSTINGS, BENEFITS, EMPLOYEE_COUNTS, JOB_SKILLS,
    COMPANIES, COMPANY_INDUSTRIES, COMPANY_SPECIALITIES, JOB_INDUSTRIES,
)
BY_NAME = {d.name: d for d in ALL}
