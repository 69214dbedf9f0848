"""Contact points: postal addresses, seasons, phones, emails and per-owner coverage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.functions.contact import (
    international_number,
    masked_email,
    month_flags,
    season,
    web_address,
)
from giftwright.functions.contact import MONTH_COLUMNS
from giftwright.functions.dates import DEFAULT_AS_OF, FAR_FUTURE, as_date, period_start, swap_reversed
from giftwright.functions.text import blank_null, eq, join_nonblank, not_blank, rt, strip_control_chars, tr
from giftwright.operators.survivorship import flag_primary
from giftwright.sources.extracts import Extracts, lookup

POSTAL_TYPES = ("Home", "Mailing", "Billing", "Shipping")
ELECTRONIC_LABELS = ("E-Mail", "Internet", "Phone")


def distinct_addresses(src: Extracts, *columns: str) -> DataFrame:
    """Addresses with exact repeats once, with the given columns or all (rows equal in addr_key are copies)."""
    return src.distinct("addresses", *(("addr_key", *columns) if columns else ()))


def with_seasons(df: DataFrame) -> DataFrame:
    start, end, day = season(month_flags())
    return df.withColumns({"season_start_month": start, "season_end_month": end, "season_end_day": day})


def address_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal start month, end month and end day from each address's month flags."""
    addrs = distinct_addresses(Extracts(spark, root), *MONTH_COLUMNS)
    return with_seasons(addrs).select("addr_key", "season_start_month", "season_end_month", "season_end_day")


def month_flag(month: int) -> Column:
    return F.col(MONTH_COLUMNS[month - 1])


def build_addresses(src: Extracts, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    as_of = as_date(as_of)
    addrs = distinct_addresses(src).join(
        src.constituent_ids(), F.col("owner_id") == F.col("constituent_id"), "left_semi"
    )
    addrs = lookup(addrs, src.codes("address_type"), rt("addr_type"), "_label", how="inner")
    electronic = F.lit(False)
    for word in ELECTRONIC_LABELS:
        electronic = electronic | F.col("_label").contains(word)
    filled = F.lit(False)
    for c in ("line1", "line2", "line3", "city", "state", "postal_code", "country"):
        filled = filled | not_blank(c)
    addrs = addrs.filter(~electronic & filled)
    eligible = eq("mail_flag", "Y") & ~F.col("_label").startswith("Former")
    order = [
        F.when(eq(rt("locator"), "g"), 0).otherwise(1),
        F.when(eq(month_flag(as_of.month), "Y"), 0).otherwise(1),
        F.col("modified_at").desc(),
        F.col("addr_key").desc(),
    ]
    addrs = flag_primary(addrs, ["owner_id"], "addr_key", order, eligible)
    addrs = with_seasons(addrs)
    far = F.lit(FAR_FUTURE).cast("timestamp_ntz")
    addrs = addrs.withColumns(
        {
            "active_to": F.when(F.col("stop_date") > far, F.col("start_date")).otherwise(F.col("stop_date")),
            "active_from": F.when(F.col("start_date") > far, F.lit(None)).otherwise(F.col("start_date")),
        }
    ).withColumns(swap_reversed("created_at", "modified_at"))
    return addrs.select(
        "addr_key",
        "owner_id",
        F.when(F.col("_label").isin(*POSTAL_TYPES), F.col("_label")).otherwise("Other").alias("address_type"),
        F.col("_label").alias("usage_type"),
        strip_control_chars(join_nonblank("\n", "line1", "line2", "line3")).alias("street"),
        "city",
        "state",
        "postal_code",
        "country",
        "is_primary",
        "season_start_month",
        "season_end_month",
        "season_end_day",
        F.col("active_from").cast("timestamp_ntz").alias("active_from"),
        "active_to",
        "created_at",
        "modified_at",
    )


def addresses(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One postal contact point per non-empty, non-electronic address, one primary per owner."""
    return build_addresses(Extracts(spark, root), as_of)


def seasonal_addresses_in_use(spark: SparkSession, root: str, month: int = 10) -> DataFrame:
    """Mailing addresses in use in `month`, with each owner's preferred one for that month."""
    columns = ("owner_id", "locator", "mail_flag", "modified_at", *MONTH_COLUMNS)
    addrs = distinct_addresses(Extracts(spark, root), *columns).filter(eq(month_flag(month), "Y") & eq("mail_flag", "Y"))
    all_y = F.forall(month_flags(), lambda f: F.coalesce(f == "Y", F.lit(False)))
    order = [F.when(eq(rt("locator"), "g"), 0).otherwise(1), F.col("modified_at").desc(), F.col("addr_key").desc()]
    addrs = flag_primary(addrs, ["owner_id"], "addr_key", order, flag="preferred_for_month")
    return addrs.select("addr_key", "owner_id", (~all_y).alias("is_seasonal"), "preferred_for_month")


def build_phones(src: Extracts, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    as_of = as_date(as_of)
    owners = src.constituent_ids()
    phones = src.raw("phones").join(owners, F.col("owner_id") == F.col("constituent_id"), "left_semi")
    phones = lookup(phones, src.codes("phone_type"), rt("phone_type"), "usage_type", how="inner")
    phone_rows = phones.select(
        F.col("phone_key").cast("string").alias("phone_id"), "owner_id", tr("phone_number").alias("number"), "usage_type"
    )
    numbers = distinct_addresses(src, "owner_id", "addr_type", "phone", "alt_phone", "fax_phone")
    addrs = numbers.join(owners, F.col("owner_id") == F.col("constituent_id"), "left_semi")
    addrs = lookup(addrs, src.codes("address_type"), rt("addr_type"), "_label", how="inner")
    t = rt("addr_type")
    business = F.when(t.isin("b", "bf"), "Business").otherwise("Home")
    fax = F.when(t.isin("af", "bf"), "Former Fax").otherwise("Direct Fax")
    slots = F.array(
        F.struct(F.lit("addr_1_").alias("p"), F.col("phone").alias("n"), business.alias("u")),
        F.struct(F.lit("addr_2_").alias("p"), F.col("alt_phone").alias("n"), business.alias("u")),
        F.struct(F.lit("addr_3_").alias("p"), F.col("fax_phone").alias("n"), fax.alias("u")),
    )
    addr_rows = (
        addrs.select("addr_key", "owner_id", F.inline(F.filter(slots, lambda s: not_blank(s["n"]))))
        .select(
            F.concat(F.col("p"), F.col("addr_key").cast("string")).alias("phone_id"),
            "owner_id",
            tr("n").alias("number"),
            F.col("u").alias("usage_type"),
        )
    )
    known = phone_rows.select(F.col("owner_id").alias("_o"), F.col("number").alias("_n")).distinct()
    addr_rows = addr_rows.join(
        known, (F.col("owner_id") == F.col("_o")) & (F.col("number") == F.col("_n")), "left_anti"
    )
    rows = phone_rows.unionByName(addr_rows)
    usage = F.col("usage_type")
    yesterday = F.date_sub(F.lit(as_of), 1)
    return rows.select(
        "phone_id",
        "owner_id",
        "number",
        "usage_type",
        F.when(usage.isin("Home", "Former Home"), "Home").when(usage == "Cell Phone", "Mobile").alias("phone_type"),
        usage.isin("Direct Fax", "Former Fax").alias("is_fax"),
        usage.contains("Business").alias("is_business"),
        international_number("number").alias("international_number"),
        F.when(usage.startswith("Former"), yesterday).alias("active_to"),
    )


def unknown_phone_types(spark: SparkSession, root: str) -> DataFrame:
    """Phone rows of constituents left out of the phone load because their type is not a known code."""
    src = Extracts(spark, root)
    rows = src.raw("phones").join(src.constituent_ids(), F.col("owner_id") == F.col("constituent_id"), "left_semi")
    return lookup(rows, src.codes("phone_type"), rt("phone_type"), "_usage").filter(F.col("_usage").isNull()).drop("_usage")


def phones(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Phone contact points from the phone table plus numbers held only on addresses."""
    return build_phones(Extracts(spark, root), as_of)


def build_emails(src: Extracts) -> DataFrame:
    ints = src.raw("internet_addresses").join(
        src.constituent_ids(), F.col("owner_id") == F.col("constituent_id"), "left_semi"
    )
    ints = lookup(ints, src.codes("internet_type"), rt("int_type"), "usage_type", how="inner")
    t = rt("int_type")
    order = [
        F.col("preferred").desc(),
        F.col("restriction").asc(),
        F.col("publish").desc(),
        F.col("stop_date").asc(),
        F.when(t == "email", 1).when(t == "addEM", 2).otherwise(3),
        F.col("start_date").asc(),
        F.col("created_at").desc(),
        F.col("int_key").asc(),
    ]
    ints = flag_primary(ints, ["owner_id"], "int_key", order)
    ints = ints.withColumn("active_from", period_start("start_date", "stop_date", "created_at"))
    ints = ints.withColumns(swap_reversed("created_at", "modified_at"))
    return ints.select(
        "int_key",
        "owner_id",
        masked_email("address").alias("email"),
        web_address("address").alias("web_address"),
        "usage_type",
        "is_primary",
        "active_from",
        F.col("stop_date").alias("active_to"),
        "created_at",
        "modified_at",
    )


def emails(spark: SparkSession, root: str) -> DataFrame:
    """Email contact points, masked undeliverable, web addresses set aside, one primary per owner."""
    return build_emails(Extracts(spark, root))


def build_contact_point_summary(src: Extracts) -> DataFrame:
    addrs = (
        distinct_addresses(src, "owner_id", "line1", "city", "postal_code", "mail_flag", "modified_at")
        .groupBy(F.col("owner_id").alias("_a_owner"))
        .agg(
            F.count_distinct(F.when(not_blank("line1") | not_blank("city") | not_blank("postal_code"), F.col("addr_key"))).alias(
                "n_addresses"
            ),
            F.max(F.when(eq("mail_flag", "Y"), F.struct("modified_at", "addr_key"))).alias("_best_addr"),
        )
    )
    phones = src.raw("phones").groupBy(F.col("owner_id").alias("_p_owner")).agg(
        F.count(F.when(not_blank("phone_number"), F.lit(1))).alias("n_phones")
    )
    is_email = F.coalesce(tr("address").rlike("@.*[.]"), F.lit(False))
    mail = F.lower(tr("address"))
    rank = F.struct(eq("preferred", "Y").alias("p"), F.col("modified_at").alias("m"), (-F.col("int_key")).alias("k"))
    emails = (
        src.raw("internet_addresses")
        .filter(is_email)
        .groupBy(F.col("owner_id").alias("_e_owner"))
        .agg(F.count(F.lit(1)).alias("n_emails"), F.max_by(mail, rank).alias("primary_email"))
    )
    cons = src.constituent_ids()
    out = (
        cons.join(addrs, F.col("constituent_id") == F.col("_a_owner"), "left")
        .join(phones, F.col("constituent_id") == F.col("_p_owner"), "left")
        .join(emails, F.col("constituent_id") == F.col("_e_owner"), "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "constituent_id",
        F.coalesce("n_addresses", zero).alias("n_addresses"),
        F.coalesce("n_phones", zero).alias("n_phones"),
        F.coalesce("n_emails", zero).alias("n_emails"),
        F.col("_best_addr.addr_key").alias("primary_addr_key"),
        "primary_email",
    )


# Spellings of (field, stored value, accepted value) that the target takes for places.
PLACE_CORRECTIONS = (
    ("country", "USA", "United States"),
    ("country", "United States", "United States"),
    ("country", "CAN", "Canada"),
    ("country", "GBR", "United Kingdom"),
    ("country", "DEU", "Germany"),
    ("country", "JPN", "Japan"),
)


def standard_places(
    spark: SparkSession, root: str, corrections: Sequence[tuple[str, str, str]] = PLACE_CORRECTIONS
) -> DataFrame:
    """State and country of every address as the target spells them; countries without a correction need review."""

    def corrected(field: str) -> Column:
        value = F.lit(None).cast("string")
        for name, stored, accepted in reversed(corrections):
            if name == field:
                value = F.when(F.lower(field) == stored.lower(), accepted).otherwise(value)
        return value

    places = Extracts(spark, root).distinct("addresses", "addr_key", "state", "country")
    places = places.select("addr_key", blank_null("state").alias("state"), blank_null("country").alias("country"))
    state = F.coalesce(corrected("state"), "state")
    return places.select(
        "addr_key",
        F.when(state.rlike(r"\A\p{L}{2}\z"), F.upper(state)).otherwise(state).alias("state"),
        F.coalesce(corrected("country"), "country").alias("country"),
        (F.col("country").isNotNull() & corrected("country").isNull()).alias("needs_review"),
    )


def countries_to_review(spark: SparkSession, root: str) -> DataFrame:
    """Countries that no correction covers, with the number of their addresses."""
    return standard_places(spark, root).filter("needs_review").groupBy("country").agg(F.count("*").alias("n_addresses"))


def contact_point_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per constituent: usable addresses, phones and emails, and the primary of each."""
    return build_contact_point_summary(Extracts(spark, root))


# Reference SQL (DuckDB), written independently.
_FLAGS = ", ".join(MONTH_COLUMNS)

ADDRESS_SEASONS_SQL = f"""
with a as (select distinct addr_key, [{_FLAGS}] as f from addresses),
s as (select addr_key, f,
        (f[1] is null or f[2] is null or f[3] is null or f[4] is null or f[5] is null or f[6] is null or f[7] is null
         or f[8] is null or f[9] is null or f[10] is null or f[11] is null or f[12] is null
         or list_bool_and(list_transform(f, lambda x: x = 'Y')) or list_bool_and(list_transform(f, lambda x: x = 'N'))) as none,
        (select min(m) from range(1, 13) t(m) where f[m] = 'Y' and f[case when m = 1 then 12 else m - 1 end] = 'N') as st,
        (select min(m) from range(1, 13) t(m) where f[m] = 'N' and f[case when m = 1 then 12 else m - 1 end] = 'Y') as fn
      from a)
select addr_key,
       cast(case when none then null else st end as integer) as season_start_month,
       cast(case when none or fn is null then null when fn = 1 then 12 else fn - 1 end as integer) as season_end_month,
       cast(case when none or fn is null then null
                 when (case when fn = 1 then 12 else fn - 1 end) in (1, 3, 5, 7, 8, 10, 12) then 31
                 when (case when fn = 1 then 12 else fn - 1 end) = 2 then 28 else 30 end as integer) as season_end_day
from s
"""

ADDRESSES_SQL = f"""
with a as (select distinct * from addresses),
cv as (select rtrim(code) as code, min(trim(value)) as label from code_values where code_table = 'address_type' group by 1),
k as (select a.*, cv.label from a join cv on cv.code = rtrim(a.addr_type)
      where a.owner_id in (select constituent_id from constituents)
        and cv.label not like '%E-Mail%' and cv.label not like '%Internet%' and cv.label not like '%Phone%'
        and (coalesce(trim(line1), '') <> '' or coalesce(trim(line2), '') <> '' or coalesce(trim(line3), '') <> ''
             or coalesce(trim(city), '') <> '' or coalesce(trim(state), '') <> '' or coalesce(trim(postal_code), '') <> ''
             or coalesce(trim(country), '') <> '')),
p as (select addr_key from (select addr_key, row_number() over (partition by owner_id order by
          case when rtrim(locator) = 'g' then 0 else 1 end, case when month_oct = 'Y' then 0 else 1 end,
          modified_at desc, addr_key desc) as rk
        from k where mail_flag = 'Y' and label not like 'Former%') where rk = 1),
s as ({ADDRESS_SEASONS_SQL})
select k.addr_key, k.owner_id,
       case when label in ('Home', 'Mailing', 'Billing', 'Shipping') then label else 'Other' end as address_type,
       label as usage_type,
       regexp_replace(nullif(concat_ws(chr(10), nullif(trim(line1), ''), nullif(trim(line2), ''), nullif(trim(line3), '')), ''),
                      '[\\x01-\\x08\\x0B\\x0C\\x0E-\\x1F]', ' ', 'g') as street,
       city, state, postal_code, country,
       k.addr_key in (select addr_key from p) as is_primary,
       s.season_start_month, s.season_end_month, s.season_end_day,
       case when start_date > timestamp '2500-01-01' then null else start_date end as active_from,
       case when stop_date > timestamp '2500-01-01' then start_date else stop_date end as active_to,
       case when modified_at < created_at then modified_at else created_at end as created_at,
       case when modified_at < created_at then created_at else modified_at end as modified_at
from k join s using (addr_key)
"""

SEASONAL_ADDRESSES_IN_USE_SQL = """
with a as (select distinct * from addresses where month_oct = 'Y' and mail_flag = 'Y'),
p as (select addr_key from (select addr_key, row_number() over (partition by owner_id order by
          case when rtrim(locator) = 'g' then 0 else 1 end, modified_at desc, addr_key desc) as rk from a) where rk = 1)
select addr_key, owner_id,
       not (coalesce(month_jan = 'Y', false) and coalesce(month_feb = 'Y', false) and coalesce(month_mar = 'Y', false)
            and coalesce(month_apr = 'Y', false) and coalesce(month_may = 'Y', false) and coalesce(month_jun = 'Y', false)
            and coalesce(month_jul = 'Y', false) and coalesce(month_aug = 'Y', false) and coalesce(month_sep = 'Y', false)
            and coalesce(month_oct = 'Y', false) and coalesce(month_nov = 'Y', false) and coalesce(month_dec = 'Y', false)) as is_seasonal,
       addr_key in (select addr_key from p) as preferred_for_month
from a
"""

PHONES_SQL = """
with cons as (select constituent_id from constituents),
pt as (select rtrim(code) as code, min(trim(value)) as label from code_values where code_table = 'phone_type' group by 1),
atc as (select rtrim(code) as code from code_values where code_table = 'address_type' group by 1),
pr as (select cast(p.phone_key as varchar) as phone_id, p.owner_id, trim(p.phone_number) as number, pt.label as usage_type
       from phones p join pt on pt.code = rtrim(p.phone_type) where p.owner_id in (select * from cons)),
a as (select distinct a.* from addresses a join atc on atc.code = rtrim(a.addr_type) where a.owner_id in (select * from cons)),
ar as (
  select 'addr_1_' || addr_key as phone_id, owner_id, trim(phone) as number,
         case when rtrim(addr_type) in ('b', 'bf') then 'Business' else 'Home' end as usage_type from a where coalesce(trim(phone), '') <> ''
  union all
  select 'addr_2_' || addr_key, owner_id, trim(alt_phone),
         case when rtrim(addr_type) in ('b', 'bf') then 'Business' else 'Home' end from a where coalesce(trim(alt_phone), '') <> ''
  union all
  select 'addr_3_' || addr_key, owner_id, trim(fax_phone),
         case when rtrim(addr_type) in ('af', 'bf') then 'Former Fax' else 'Direct Fax' end from a where coalesce(trim(fax_phone), '') <> ''),
allr as (select * from pr
         union all
         select * from ar where not exists (select 1 from pr where pr.owner_id = ar.owner_id and pr.number = ar.number))
select phone_id, owner_id, number, usage_type,
       case when usage_type in ('Home', 'Former Home') then 'Home' when usage_type = 'Cell Phone' then 'Mobile' end as phone_type,
       usage_type in ('Direct Fax', 'Former Fax') as is_fax,
       usage_type like '%Business%' as is_business,
       case when length(replace(replace(replace(replace(replace(number, '(', ''), ')', ''), ' ', ''), '-', ''), '.', '')) > 10
            then number end as international_number,
       case when usage_type like 'Former%' then date '2026-09-30' end as active_to
from allr
"""

EMAILS_SQL = """
with it as (select rtrim(code) as code, min(trim(value)) as label from code_values where code_table = 'internet_type' group by 1),
e as (select i.*, it.label from internet_addresses i join it on it.code = rtrim(i.int_type)
      where i.owner_id in (select constituent_id from constituents)),
p as (select int_key from (select int_key, row_number() over (partition by owner_id order by
        preferred desc nulls last, restriction asc nulls first, publish desc nulls last, stop_date asc nulls first,
        case rtrim(int_type) when 'email' then 1 when 'addEM' then 2 else 3 end,
        start_date asc nulls first, created_at desc nulls last, int_key asc) as rk from e) where rk = 1)
select int_key, owner_id,
       case when address like '%@%.%' then lower(trim(address)) else 'intaddr@x.com' end || '.invalid' as email,
       case when address like '%@%.%' then '' else address end as web_address,
       label as usage_type, int_key in (select int_key from p) as is_primary,
       case when stop_date is not null and start_date is null then created_at else start_date end as active_from,
       stop_date as active_to,
       case when modified_at < created_at then modified_at else created_at end as created_at,
       case when modified_at < created_at then created_at else modified_at end as modified_at
from e
"""

CONTACT_POINT_SUMMARY_SQL = """
with a as (select owner_id,
                  count(distinct case when coalesce(trim(line1), '') <> '' or coalesce(trim(city), '') <> ''
                                        or coalesce(trim(postal_code), '') <> '' then addr_key end) as n
           from addresses group by 1),
ak as (select owner_id, addr_key from (select owner_id, addr_key, row_number() over (partition by owner_id order by modified_at desc, addr_key desc) rk
       from addresses where mail_flag = 'Y') where rk = 1),
p as (select owner_id, count(*) as n from phones where coalesce(trim(phone_number), '') <> '' group by 1),
em as (select * from internet_addresses where regexp_matches(trim(address), '@.*[.]')),
ec as (select owner_id, count(*) as n from em group by 1),
ep as (select owner_id, lower(trim(address)) as addr from (select owner_id, address, row_number() over (partition by owner_id
         order by case when preferred = 'Y' then 0 else 1 end, modified_at desc, int_key asc) rk from em) where rk = 1)
select c.constituent_id, coalesce(a.n, 0) as n_addresses, coalesce(p.n, 0) as n_phones, coalesce(ec.n, 0) as n_emails,
       ak.addr_key as primary_addr_key, ep.addr as primary_email
from constituents c left join a on a.owner_id = c.constituent_id left join ak on ak.owner_id = c.constituent_id
left join p on p.owner_id = c.constituent_id left join ec on ec.owner_id = c.constituent_id
left join ep on ep.owner_id = c.constituent_id
"""

REJECTED_PHONE_TYPES_SQL = """
select p.* from phones p
where p.owner_id in (select constituent_id from constituents)
  and coalesce(rtrim(p.phone_type) not in (select rtrim(code) from code_values where code_table = 'phone_type'), true)
"""

STANDARD_PLACES_SQL = r"""
with c(stored, accepted) as (values ('usa', 'United States'), ('united states', 'United States'), ('can', 'Canada'),
                                    ('gbr', 'United Kingdom'), ('deu', 'Germany'), ('jpn', 'Japan')),
a as (select distinct addr_key, nullif(trim(state), '') as state, nullif(trim(country), '') as country from addresses)
select addr_key, case when regexp_full_match(a.state, '\p{L}{2}') then upper(a.state) else a.state end as state,
       coalesce(c.accepted, a.country) as country, a.country is not null and c.accepted is null as needs_review
from a left join c on c.stored = lower(a.country)
"""
