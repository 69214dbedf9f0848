"""Declared schemas of the raw donor-database extracts.

Extracts are always read with these schemas, never inferred, so a file that
drifts (a column retyped or missing) fails loudly or reads as NULL instead of
silently changing the plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)

_TYPES = {"s": StringType(), "l": LongType(), "i": IntegerType(), "m": MONEY, "t": TimestampNTZType(), "b": BooleanType()}


def _schema(spec: str) -> StructType:
    """Builds a schema from 'name:kind' words; kind defaults to string."""
    fields = []
    for word in spec.split():
        name, _, kind = word.partition(":")
        fields.append(StructField(name, _TYPES[kind or "s"], True))
    return StructType(fields)


_MONTHS = " ".join(f"month_{m}" for m in ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"))

SCHEMAS: dict[str, StructType] = {
    "code_values": _schema(
        "code_table code value code_type active comment sort_order:i credit_code account_code campaign "
        "campaign_year user_id amount:m start_date:t stop_date:t modified_at:t"
    ),
    "constituents": _schema(
        "constituent_id table_type constituent_code gender birth_date:t marital_status ethnicity_code "
        "source_code industry_code class_year alternate_id comment deceased_date:t created_at:t modified_at:t"
    ),
    "names": _schema(
        "name_key:l owner_id name_type title first_name middle_name last_name suffix formal_name "
        "plural_salutation salutation casual_salutation source_code comment publish_flag current_flag "
        "created_at:t modified_at:t"
    ),
    "relations": _schema(
        "rel_key:l reverse_key:l owner_id related_id rel_code reverse_code rel_group reverse_group title "
        "first_name middle_name last_name suffix sex birth_date:t comment start_date:t stop_date:t "
        "created_at:t modified_at:t"
    ),
    "addresses": _schema(
        "addr_key:l owner_id addr_type line1 line2 line3 city state postal_code country county region_code "
        f"locator source_code mail_flag {_MONTHS} phone alt_phone fax_phone phone1_restriction "
        "phone2_restriction phone3_restriction start_date:t stop_date:t created_at:t modified_at:t"
    ),
    "phones": _schema(
        "phone_key:l owner_id phone_number phone_type restriction source_code verified_date:t "
        "created_at:t modified_at:t"
    ),
    "internet_addresses": _schema(
        "int_key:l owner_id address int_type preferred restriction publish source_code comment "
        "start_date:t stop_date:t created_at:t modified_at:t"
    ),
    "schools": _schema(
        "school_key:l owner_id institution_code degree_code school_code campus source_code degree_year "
        "degree_month degree_day preferred_year subject1 subject2 subject3 subject4 comment "
        "created_at:t modified_at:t"
    ),
    "jobs": _schema(
        "job_key:l owner_id company_id company_name job_title status occupation industry_code division "
        "comment start_date:t stop_date:t created_at:t modified_at:t"
    ),
    "gifts": _schema(
        "gift_key:l group_key:l joint_key:l pledge_key:l honor_key:l donor_id gift_type amount:m "
        "pledged_amount:m joint_amount:m stated_total:m fund_code campaign_code solicitation_code "
        "solicitor_id tender batch_number anonymous revocable class1 class2 check_number source_code "
        "comment effective_date:t processed_date:t created_at:t modified_at:t"
    ),
    "installments": _schema(
        "inst_key:l pledge_key:l due_date:t due_amount:m balance_amount:m created_at:t modified_at:t"
    ),
    "research_records": _schema(
        "record_key:l source_table owner_id type_code value_text lookup1 lookup2 lookup3 lookup4 "
        "amount1:m amount2:m amount3:m text1 text2 text3 comment active rating_company source_code "
        "date1:t date2:t date3:t created_at:t modified_at:t"
    ),
}

# The twelve extracts, in load order.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

# What the target system returns after a load.
SCHEMAS |= {
    "target_accounts": _schema(
        "target_id:l external_id record_type primary_target_id:l auto_created created_at:t modified_at:t"
    ),
    "load_results": _schema(
        "result_key:l load_table external_id is_success:b error field_name field_value loaded_at:t"
    ),
}

# Column naming the owning constituent, where a table has one.
OWNER_COLUMN: dict[str, str] = {
    "names": "owner_id",
    "relations": "owner_id",
    "addresses": "owner_id",
    "phones": "owner_id",
    "internet_addresses": "owner_id",
    "schools": "owner_id",
    "jobs": "owner_id",
    "research_records": "owner_id",
    "gifts": "donor_id",
}

# Code columns and the code list (code_values.code_table) that decodes them.
LOOKUP_MAP: dict[tuple[str, str], str] = {
    ("constituents", "table_type"): "table_type",
    ("constituents", "constituent_code"): "constituent_code",
    ("constituents", "marital_status"): "marital_status",
    ("constituents", "ethnicity_code"): "ethnicity",
    ("constituents", "source_code"): "source_type",
    ("constituents", "industry_code"): "industry",
    ("names", "name_type"): "name_type",
    ("relations", "rel_code"): "relation_code",
    ("relations", "reverse_code"): "relation_code",
    ("addresses", "addr_type"): "address_type",
    ("phones", "phone_type"): "phone_type",
    ("internet_addresses", "int_type"): "internet_type",
    ("schools", "institution_code"): "institution",
    ("schools", "degree_code"): "degree",
    ("schools", "subject1"): "subject",
    ("schools", "subject2"): "subject",
    ("schools", "subject3"): "subject",
    ("schools", "subject4"): "subject",
    ("jobs", "status"): "job_status",
    ("gifts", "fund_code"): "fund",
    ("gifts", "campaign_code"): "campaign",
    ("gifts", "solicitation_code"): "solicitation",
    ("gifts", "tender"): "tender",
    ("gifts", "batch_number"): "gift_batch",
    ("gifts", "solicitor_id"): "staff_user",
}

# The nine prospect-research sources held in research_records.source_table.
RESEARCH_SOURCES: tuple[str, ...] = (
    "demographic",
    "rating",
    "finance",
    "prospect_note",
    "donor_profile",
    "attribute",
    "media",
    "research_source",
    "screening",
)
