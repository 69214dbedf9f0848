"""Outright gifts: transactions, fund allocations, soft credits and giving reports.

Every job takes `(spark, root)` where `root` is the folder holding the raw
extracts, and returns a lazy DataFrame; `build_*` functions take an
`Extracts` so several jobs can share one source definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftwright.functions.constituents import is_person
from giftwright.functions.text import default_code, not_blank, rt, tr
from giftwright.operators.ledger import (
    allocate_by_fund,
    fund_of,
    money,
    of_type,
    outright_lines,
    rollup_transactions,
    soft_credit_rows,
    with_header,
)
from giftwright.operators.survivorship import top_k
from giftwright.plans.accounts import ORGANIZATIONS_SQL, PERSONS_SQL, donor_categories
from giftwright.session import run_folder
from giftwright.sources.extracts import Extracts

# Columns that tell outright gift lines and their transactions.
LINKS = ("group_key", "joint_key", "pledge_key", "honor_key")

# What the load jobs read of ledger lines, of outright gift lines and of the header lines of their transactions.
LEDGER_COLUMNS = (
    "gift_key", "gift_type", *LINKS, "donor_id", "amount", "pledged_amount", "joint_amount", "fund_code", "effective_date",
    "tender", "anonymous", "solicitation_code", "campaign_code",
)
LINE_COLUMNS = ("fund_code", "donor_id")
HEADER_COLUMNS = ("donor_id", "effective_date", "tender", "stated_total", "campaign_code", "solicitation_code")


def ledger(src: Extracts, *columns: str) -> DataFrame:
    """Distinct ledger lines (exact repeats once) with their key, type and the given columns.

    Rows equal in gift_key are copies, so a projection that keeps gift_key
    de-duplicates exactly like the full rows do, and each job reads and
    shuffles only the columns it names. A plain distinct lets each use push its
    own filter beneath the de-duplication.
    """
    needed = tuple(dict.fromkeys(("gift_key", "gift_type", *columns)))
    return src.shared("ledger_lines", lambda *cols: src.distinct("gifts", *cols), needed, LEDGER_COLUMNS).select(*needed)


def solicitation_campaigns(src: Extracts) -> DataFrame:
    """Solicitation code to its trimmed campaign (fixed-size code list)."""
    return (
        src.codes("solicitation", F.trim("campaign").alias("campaign"))
        .groupBy("code")
        .agg(F.min("campaign").alias("sol_campaign"))
    )


def transaction_lines(src: Extracts, *columns: str) -> DataFrame:
    """Outright gift lines with their transaction, amount and the given columns."""
    return src.shared(
        "outright_lines", lambda *cols: outright_lines(ledger(src, *LINKS, "amount", *cols)), columns, LINE_COLUMNS
    )


def headed_transactions(src: Extracts, lines: DataFrame, *columns: str) -> DataFrame:
    """Outright gift transactions, summed over `lines`, with the given columns of their header line as h_*."""
    return src.shared(
        "outright_transactions",
        lambda *cols: with_header(rollup_transactions(lines), src.raw("gifts"), "transaction_id", list(cols)),
        columns,
        HEADER_COLUMNS,
    )


def build_outright_gifts(src: Extracts) -> DataFrame:
    txns = headed_transactions(src, transaction_lines(src), *HEADER_COLUMNS)
    sol = solicitation_campaigns(src)
    txns = txns.join(sol, rt("h_solicitation_code") == sol["code"], "left")
    campaign = F.when(not_blank("sol_campaign"), F.col("sol_campaign")).otherwise(default_code("h_campaign_code"))
    people = src.raw("constituents").filter(is_person()).select(F.col("constituent_id").alias("_person"))
    txns = txns.join(people, F.col("h_donor_id") == F.col("_person"), "left")
    return txns.select(
        "transaction_id",
        F.col("h_donor_id").alias("donor_id"),
        "amount",
        F.to_date("h_effective_date").alias("gift_date"),
        tr("h_tender").alias("tender"),
        campaign.alias("campaign_id"),
        F.when(F.col("_person").isNotNull(), "Individual").otherwise("Organizational").alias("gift_type"),
        money(F.col("h_stated_total") - F.col("amount")).alias("total_gap"),
    )


def outright_gifts(spark: SparkSession, root: str) -> DataFrame:
    """One transaction per split/joint outright gift, attributes from its header line."""
    return build_outright_gifts(Extracts(spark, root))


def build_gift_allocations(src: Extracts) -> DataFrame:
    lines = transaction_lines(src, "fund_code")
    totals = headed_transactions(src, lines)
    return allocate_by_fund(lines, "transaction_id", totals, "transaction_id")


def gift_allocations(spark: SparkSession, root: str) -> DataFrame:
    """Each outright gift transaction split by fund, with its share of the total."""
    return build_gift_allocations(Extracts(spark, root))


def build_gift_soft_credits(src: Extracts) -> DataFrame:
    lines = transaction_lines(src, "donor_id")
    txns = headed_transactions(src, lines, "donor_id")
    return soft_credit_rows(lines, "transaction_id", txns, "h_donor_id", "transaction_id")


def gift_soft_credits(spark: SparkSession, root: str) -> DataFrame:
    """Full credit to every joint donor of an outright gift other than the payer."""
    return build_gift_soft_credits(Extracts(spark, root))


def build_campaign_results(src: Extracts) -> DataFrame:
    txns = build_outright_gifts(src)
    per = txns.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_distinct("donor_id").alias("n_donors"),
        money(F.sum("amount")).alias("amount"),
    )
    camps = (
        src.codes("campaign", F.trim("campaign_year").alias("year"))
        .select(default_code("code").alias("_cid"), "label", "year")
        .groupBy("_cid")
        .agg(F.min("label").alias("campaign_name"), F.min("year").alias("campaign_year"))
    )
    out = per.join(camps, per["campaign_id"] == camps["_cid"], "left")
    return out.select("campaign_id", "campaign_name", "campaign_year", "n_transactions", "n_donors", "amount")


def campaign_results(spark: SparkSession, root: str) -> DataFrame:
    """Outright gift results per campaign: transactions, donors and money."""
    return build_campaign_results(Extracts(spark, root))


def build_lifetime_giving(src: Extracts) -> DataFrame:
    lines = ledger(src, "donor_id", "amount", "effective_date").filter(of_type("g", "y"))
    per = lines.groupBy("donor_id").agg(
        money(F.sum("amount")).alias("_total"),
        F.count(F.lit(1)).alias("_n"),
        F.min("effective_date").alias("first_gift_date"),
        F.max("effective_date").alias("last_gift_date"),
    )
    ids = src.constituent_ids()
    out = ids.join(per, ids["constituent_id"] == per["donor_id"], "left")
    return out.select(
        "constituent_id",
        F.coalesce(F.col("_total"), F.lit(0).cast("decimal(19,4)")).alias("total"),
        F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias("n_lines"),
        "first_gift_date",
        "last_gift_date",
    )


def lifetime_giving(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime hard-credit giving per constituent with first and last gift dates."""
    return build_lifetime_giving(Extracts(spark, root))


def donor_years(src: Extracts) -> DataFrame:
    """Hard-credit giving per donor and calendar year (gifts and pledge payments)."""
    lines = ledger(src, "donor_id", "amount", "effective_date", "fund_code").filter(of_type("g", "y", "b"))
    return lines.groupBy("donor_id", F.year("effective_date").alias("year")).agg(
        money(F.sum("amount")).alias("amount"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(fund_of()).alias("n_funds"),
    )


def giving_by_donor_year(spark: SparkSession, root: str) -> DataFrame:
    """Giving per donor and calendar year over gifts and pledge payments."""
    return donor_years(Extracts(spark, root))


def top_donors_by_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k largest donors of each calendar year; ties go to the smaller donor id."""
    per = donor_years(Extracts(spark, root)).select("donor_id", "year", "amount")
    best = top_k(per, ["year"], [F.col("amount").desc(), F.col("donor_id")], k)
    return best.select("year", F.col("rank").cast("int").alias("rank"), "donor_id", "amount")


def build_fund_giving_by_year(src: Extracts) -> DataFrame:
    lines = ledger(src, "donor_id", "amount", "effective_date", "fund_code").filter(of_type("g", "y", "b"))
    per = lines.groupBy(fund_of().alias("fund"), F.year("effective_date").alias("year")).agg(
        money(F.sum("amount")).alias("amount"), F.count_distinct("donor_id").alias("n_donors")
    )
    funds = (
        src.codes("fund")
        .select(default_code("code").alias("_fund"), "label")
        .groupBy("_fund")
        .agg(F.min("label").alias("fund_name"))
    )
    out = per.join(funds, per["fund"] == funds["_fund"], "left")
    return out.select("fund", "year", "fund_name", "amount", "n_donors")


def fund_giving_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Giving per fund designation and calendar year, with the fund's name."""
    return build_fund_giving_by_year(Extracts(spark, root))


def donor_retention(spark: SparkSession, root: str) -> DataFrame:
    """New, retained, recovered and lapsed donors of each year, also of years without any giving."""
    lines = ledger(Extracts(spark, root), "donor_id", "effective_date").filter(of_type("g", "y", "b"))
    given = lines.select("donor_id", F.year("effective_date").alias("year")).filter(F.col("year").isNotNull()).distinct()
    before = F.lag("year").over(Window.partitionBy("donor_id").orderBy("year"))
    given = given.filter(F.col("donor_id").isNotNull()).withColumn("_before", before)
    per = given.groupBy("year").agg(
        F.count("*").alias("n_donors"),
        F.count_if(F.col("_before").isNull()).alias("n_new"),
        F.count_if(F.col("_before") == F.col("year") - 1).alias("n_retained"),
        F.count_if(F.col("_before") < F.col("year") - 1).alias("n_recovered"),
    )
    years = per.agg(F.explode(F.sequence(F.min("year"), F.max("year"))).alias("year"))
    previous = per.select((F.col("year") + 1).alias("year"), F.col("n_donors").alias("_previous"))
    counts = years.join(per, "year", "left").join(previous, "year", "left").na.fill(0)
    return counts.select(
        "year",
        "n_donors",
        "n_new",
        "n_retained",
        "n_recovered",
        (F.col("_previous") - F.col("n_retained")).alias("n_lapsed"),
        F.try_divide("n_retained", "_previous").alias("retention_rate"),
    )


# Purposes of the support survey by a text that the fund's name contains; the first match counts.
SURVEY_PURPOSES = (
    ("Library", "Library"),
    ("Athletics", "Athletics"),
    ("Scholarship", "Student Financial Aid"),
    ("Capital", "Prop., Build. & Equipment"),
    ("Unrestricted", "Unrestricted"),
    ("Annual Fund", "Unrestricted"),
)
OTHER_PURPOSE = "Other Purposes"


def fund_purposes(src: Extracts, purposes: Sequence[tuple[str, str]] = SURVEY_PURPOSES) -> DataFrame:
    """(fund, fund_name, purpose) of every fund designation."""
    purpose = F.lit(OTHER_PURPOSE)
    for text, name in reversed(purposes):
        purpose = F.when(F.col("fund_name").contains(text), name).otherwise(purpose)
    funds = src.codes("fund").groupBy(default_code("code").alias("fund")).agg(F.min("label").alias("fund_name"))
    return funds.withColumn("purpose", purpose)


def support_survey(
    spark: SparkSession, root: str, purposes: Sequence[tuple[str, str]] = SURVEY_PURPOSES
) -> DataFrame:
    """Giving per fiscal year (July to June), donor category and purpose, with a total per category.

    Also writes the purpose of every fund designation, for those who check the survey.
    """
    src = Extracts(spark, root)
    folder = run_folder(spark, "fund_purposes")
    fund_purposes(src, purposes).write.parquet(folder)
    funds = spark.read.parquet(folder).select(F.col("fund").alias("_fund"), "purpose")
    lines = ledger(src, "donor_id", "amount", "effective_date", "fund_code").filter(of_type("g", "y", "b"))
    fiscal_year = F.year("effective_date") + F.when(F.month("effective_date") >= 7, 1).otherwise(0)
    # Summed per donor and fund first, so that a donor with many lines sends one row to each later step.
    given = lines.groupBy(fiscal_year.alias("fiscal_year"), "donor_id", fund_of().alias("fund")).agg(
        F.sum("amount").alias("amount")
    )
    donors = donor_categories(src).select(F.col("constituent_id").alias("_donor"), "donor_category")
    rows = given.join(funds, F.col("fund") == F.col("_fund"), "left").join(
        donors, F.col("donor_id") == F.col("_donor"), "left"
    )
    counted_in = F.array(F.coalesce("purpose", F.lit(OTHER_PURPOSE)), F.lit("Total"))
    return (
        rows.select(
            "fiscal_year",
            F.coalesce("donor_category", F.lit("Unknown")).alias("donor_category"),
            F.explode(counted_in).alias("purpose"),
            "amount",
            "donor_id",
        )
        .groupBy("fiscal_year", "donor_category", "purpose")
        .agg(money(F.sum("amount")).alias("amount"), F.count_distinct("donor_id").alias("n_donors"))
    )


def ledger_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Counts and money totals per ledger line type, for sign-off of the migrated ledger."""
    led = ledger(Extracts(spark, root), "donor_id", "amount", "joint_amount", "pledged_amount", "effective_date")
    return led.groupBy(rt("gift_type").alias("gift_type")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("donor_id").alias("n_donors"),
        money(F.sum("amount")).alias("amount"),
        money(F.sum("joint_amount")).alias("joint_amount"),
        money(F.sum("pledged_amount")).alias("pledged_amount"),
        F.min("effective_date").alias("first_date"),
        F.max("effective_date").alias("last_date"),
    )


def reconcile_ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose stated total disagrees with the sum of their lines."""
    led = ledger(Extracts(spark, root), "group_key", "amount", "stated_total")
    sums = led.groupBy("group_key").agg(money(F.sum("amount")).alias("line_sum"))
    stated = led.filter(F.col("stated_total").isNotNull()).select("group_key", "stated_total").distinct()
    out = stated.join(sums, "group_key").filter(F.col("stated_total") != F.col("line_sum"))
    return out.select("group_key", "stated_total", "line_sum", money(F.col("stated_total") - F.col("line_sum")).alias("gap"))


DONOR_RETENTION_SQL = """
with g as (select distinct donor_id, year(effective_date) as y from gifts
           where rtrim(gift_type) in ('g', 'y', 'b') and donor_id is not null and effective_date is not null),
ys as (select unnest(range((select min(y) from g), (select max(y) from g) + 1)) as y),
c as (
  select cast(ys.y as integer) as year,
    (select count(*) from g where g.y = ys.y) as n_donors,
    (select count(*) from g where g.y = ys.y
       and not exists (select 1 from g b where b.donor_id = g.donor_id and b.y < g.y)) as n_new,
    (select count(*) from g where g.y = ys.y
       and exists (select 1 from g b where b.donor_id = g.donor_id and b.y = g.y - 1)) as n_retained,
    (select count(*) from g where g.y = ys.y - 1
       and not exists (select 1 from g b where b.donor_id = g.donor_id and b.y = g.y + 1)) as n_lapsed,
    (select count(*) from g where g.y = ys.y - 1) as n_previous
  from ys)
select year, n_donors, n_new, n_retained, n_donors - n_new - n_retained as n_recovered, n_lapsed,
       n_retained / nullif(n_previous, 0) as retention_rate
from c
"""

# Reference SQL (DuckDB) over the raw tables, written independently in the
# plain correlated form; tests compare each job with it.
OUTRIGHT_LINES_SQL = """
with g as (select distinct * from gifts),
lines as (
  select l.*, case when l.joint_key in (0, 1) then l.group_key
                   else (select t.group_key from g t where t.gift_key = l.joint_key limit 1) end as transaction_id
  from g l
  where rtrim(l.gift_type) = 'g'
    and not exists (select 1 from g x where x.honor_key = l.gift_key and x.pledge_key > 5000)
    and (l.joint_key in (0, 1) or l.joint_key > 5000)
),
tl as (select * from lines where transaction_id is not null
       and exists (select 1 from g h where h.gift_key = lines.transaction_id))
"""

OUTRIGHT_GIFTS_SQL = OUTRIGHT_LINES_SQL + """
, tx as (select transaction_id, cast(sum(amount) as decimal(19,4)) as amount from tl group by 1)
select tx.transaction_id, h.donor_id, tx.amount, cast(h.effective_date as date) as gift_date,
       trim(h.tender) as tender,
       coalesce((select nullif(trim(s.campaign), '') from code_values s
                 where s.code_table = 'solicitation' and rtrim(s.code) = rtrim(h.solicitation_code)),
                nullif(trim(h.campaign_code), ''), 'default') as campaign_id,
       case when exists (select 1 from constituents c where c.constituent_id = h.donor_id
                         and (rtrim(c.table_type) = 'INDIV' or (rtrim(c.table_type) = '' and rtrim(c.gender) = 'M')))
            then 'Individual' else 'Organizational' end as gift_type,
       cast(h.stated_total - tx.amount as decimal(19,4)) as total_gap
from tx join g h on h.gift_key = tx.transaction_id
"""

GIFT_ALLOCATIONS_SQL = OUTRIGHT_LINES_SQL + """
, tx as (select transaction_id, sum(amount) as total from tl group by 1),
f as (select transaction_id, coalesce(nullif(trim(fund_code), ''), 'default') as fund,
             cast(sum(amount) as decimal(19,4)) as amount from tl group by 1, 2)
select cast(f.transaction_id as varchar) || '-' || f.fund as allocation_id, f.transaction_id, f.fund, f.amount,
       cast(round(f.amount * 100 / tx.total, 4) as decimal(19,4)) as percent
from f join tx using (transaction_id) where tx.total <> 0
"""

GIFT_SOFT_CREDITS_SQL = OUTRIGHT_LINES_SQL + """
, tx as (select transaction_id, cast(sum(amount) as decimal(19,4)) as amount from tl group by 1)
select distinct cast(tl.transaction_id as varchar) || '-' || tl.donor_id as credit_id, tl.transaction_id,
       tl.donor_id as recipient_id, tx.amount
from tl join tx using (transaction_id) join g h on h.gift_key = tl.transaction_id
where tl.donor_id <> h.donor_id
"""

CAMPAIGN_RESULTS_SQL = """
with t as (""" + OUTRIGHT_GIFTS_SQL + """)
select t.campaign_id,
       (select min(trim(value)) from code_values c where c.code_table = 'campaign'
          and coalesce(nullif(trim(c.code), ''), 'default') = t.campaign_id) as campaign_name,
       (select min(trim(campaign_year)) from code_values c where c.code_table = 'campaign'
          and coalesce(nullif(trim(c.code), ''), 'default') = t.campaign_id) as campaign_year,
       count(*) as n_transactions, count(distinct donor_id) as n_donors, cast(sum(amount) as decimal(19,4)) as amount
from t group by t.campaign_id
"""

LIFETIME_GIVING_SQL = """
with g as (select distinct * from gifts where rtrim(gift_type) in ('g', 'y'))
select c.constituent_id, cast(coalesce(sum(g.amount), 0) as decimal(19,4)) as total, count(g.gift_key) as n_lines,
       min(g.effective_date) as first_gift_date, max(g.effective_date) as last_gift_date
from constituents c left join g on g.donor_id = c.constituent_id
group by c.constituent_id
"""

GIVING_BY_DONOR_YEAR_SQL = """
with g as (select distinct * from gifts where rtrim(gift_type) in ('g', 'y', 'b'))
select donor_id, cast(year(effective_date) as integer) as year, cast(sum(amount) as decimal(19,4)) as amount,
       count(*) as n_lines, count(distinct coalesce(nullif(trim(fund_code), ''), 'default')) as n_funds
from g group by 1, 2
"""

TOP_DONORS_BY_YEAR_SQL = """
with d as (""" + GIVING_BY_DONOR_YEAR_SQL + """),
r as (select year, cast(row_number() over (partition by year order by amount desc, donor_id) as integer) as rank,
             donor_id, amount from d)
select * from r where rank <= 10
"""

FUND_GIVING_BY_YEAR_SQL = """
with g as (select distinct * from gifts where rtrim(gift_type) in ('g', 'y', 'b')),
f as (select coalesce(nullif(trim(fund_code), ''), 'default') as fund, cast(year(effective_date) as integer) as year,
             cast(sum(amount) as decimal(19,4)) as amount, count(distinct donor_id) as n_donors from g group by 1, 2)
select f.fund, f.year,
       (select min(trim(value)) from code_values c where c.code_table = 'fund'
          and coalesce(nullif(trim(c.code), ''), 'default') = f.fund) as fund_name,
       f.amount, f.n_donors
from f
"""

LEDGER_CONTROL_TOTALS_SQL = """
with g as (select distinct * from gifts)
select rtrim(gift_type) as gift_type, count(*) as n_lines, count(distinct donor_id) as n_donors,
       cast(sum(amount) as decimal(19,4)) as amount, cast(sum(joint_amount) as decimal(19,4)) as joint_amount,
       cast(sum(pledged_amount) as decimal(19,4)) as pledged_amount,
       min(effective_date) as first_date, max(effective_date) as last_date
from g group by 1
"""

RECONCILE_LEDGER_TOTALS_SQL = """
with g as (select distinct * from gifts),
s as (select group_key, cast(sum(amount) as decimal(19,4)) as line_sum from g group by 1),
st as (select distinct group_key, stated_total from g where stated_total is not null)
select st.group_key, st.stated_total, s.line_sum, cast(st.stated_total - s.line_sum as decimal(19,4)) as gap
from st join s using (group_key) where st.stated_total <> s.line_sum
"""

SUPPORT_SURVEY_SQL = f"""
with g as (select distinct * from gifts where rtrim(gift_type) in ('g', 'y', 'b')),
d as (select constituent_id, donor_category from ({PERSONS_SQL})
      union all select constituent_id, donor_category from ({ORGANIZATIONS_SQL})),
f as (select coalesce(nullif(trim(code), ''), 'default') as fund, min(trim(value)) as name
      from code_values where code_table = 'fund' group by 1),
r as (select year(effective_date + interval 6 month) as fiscal_year, coalesce(d.donor_category, 'Unknown') as donor_category,
             case when f.name like '%Library%' then 'Library' when f.name like '%Athletics%' then 'Athletics'
                  when f.name like '%Scholarship%' then 'Student Financial Aid'
                  when f.name like '%Capital%' then 'Prop., Build. & Equipment'
                  when f.name like '%Unrestricted%' or f.name like '%Annual Fund%' then 'Unrestricted'
                  else 'Other Purposes' end as purpose, amount, donor_id
      from g left join d on d.constituent_id = g.donor_id
      left join f on f.fund = coalesce(nullif(trim(g.fund_code), ''), 'default'))
select cast(fiscal_year as integer) as fiscal_year, donor_category, coalesce(purpose, 'Total') as purpose,
       cast(sum(amount) as decimal(19,4)) as amount, count(distinct donor_id) as n_donors
from r group by grouping sets ((fiscal_year, donor_category, purpose), (fiscal_year, donor_category))
"""
