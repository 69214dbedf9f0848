"""Person-to-person relationships: role pairs, resolved edges, mismatches and conflicts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.functions.constituents import entity_kind, is_person
from giftwright.functions.dates import period_start, swap_reversed
from giftwright.functions.text import not_blank, rt
from giftwright.plans.households import partner_of
from giftwright.session import stored
from giftwright.sources.extracts import Extracts, lookup


def family_person_edges(src: Extracts) -> DataFrame:
    """Relations in the family group on both sides whose two ends are persons."""
    people = src.raw("constituents").filter(is_person()).select("constituent_id")
    rel = src.raw("relations").filter((rt("rel_group") == "f") & (rt("reverse_group") == "f"))
    rel = rel.join(people, F.col("owner_id") == F.col("constituent_id"), "left_semi")
    return rel.join(
        people.select(F.col("constituent_id").alias("_rid")), F.col("related_id") == F.col("_rid"), "left_semi"
    )


def role_pairs(spark: SparkSession, root: str, deny: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Family role pairs in use, one orientation per pair, flagging denied combinations."""
    deny = list(deny)
    edges = family_person_edges(Extracts(spark, root))
    pairs = edges.select(rt("rel_code").alias("role"), rt("reverse_code").alias("reverse_role")).distinct()
    pairs = pairs.filter(F.col("role") > F.col("reverse_role"))
    denied = F.lit(False)
    for a, b in deny:
        denied = denied | ((F.col("role") == a) & (F.col("reverse_role") == b)) | (
            (F.col("role") == b) & (F.col("reverse_role") == a)
        )
    return pairs.select(
        F.concat("role", F.lit("-"), "reverse_role", F.lit("_CCR")).alias("pair_key"),
        "role",
        "reverse_role",
        denied.alias("is_denied"),
    )


def build_relationships(src: Extracts) -> DataFrame:
    edges = family_person_edges(src).filter(F.col("owner_id") != F.col("related_id"))
    mirror = edges.select(F.col("rel_key").alias("_mirror"))
    out = edges.join(mirror, F.col("reverse_key") == F.col("_mirror"), "left")
    out = out.withColumn("start_date", period_start("start_date", "stop_date", "created_at"))
    out = out.withColumns(swap_reversed("created_at", "modified_at"))
    return out.select(
        F.concat_ws("-", F.col("rel_key").cast("string"), F.col("reverse_key").cast("string")).alias("rel_id"),
        "owner_id",
        "related_id",
        rt("rel_code").alias("role"),
        rt("reverse_code").alias("reverse_role"),
        F.when(
            F.col("_mirror").isNotNull(),
            F.concat_ws("-", F.col("reverse_key").cast("string"), F.col("rel_key").cast("string")),
        ).alias("inverse_id"),
        "start_date",
        "stop_date",
        "created_at",
        "modified_at",
    )


def relationships(spark: SparkSession, root: str) -> DataFrame:
    """Person-to-person relationships with both ends resolved and inverse keys for mirrored edges."""
    return build_relationships(Extracts(spark, root))


PARTNER_CODES = ("sp", "lp", "ssp", "dsp")


def _ties(src: Extracts) -> dict[str, DataFrame]:
    """(person_id, relative_id) of recorded parents, siblings and partners, whichever side recorded them."""
    people = src.raw("constituents").where(is_person()).select("constituent_id")
    relations = (
        src.raw("relations")
        .where("owner_id <> related_id")
        .join(people, F.col("owner_id") == F.col("constituent_id"), "left_semi")
        .join(people, F.col("related_id") == F.col("constituent_id"), "left_semi")
        .select(rt("rel_code").alias("role"), "owner_id", "related_id")
    )

    def pairs(roles: tuple[str, ...], person: str, relative: str) -> DataFrame:
        rows = relations.where(F.col("role").isin(*roles))
        return rows.select(F.col(person).alias("person_id"), F.col(relative).alias("relative_id"))

    def mutual(*roles: str) -> DataFrame:
        return pairs(roles, "owner_id", "related_id").unionByName(pairs(roles, "related_id", "owner_id")).distinct()

    parents = pairs(("ch",), "owner_id", "related_id").unionByName(pairs(("pa",), "related_id", "owner_id")).distinct()
    return {
        "parents": stored(parents, "parents"),
        "siblings": stored(mutual("sib"), "siblings"),
        "partners": stored(mutual(*PARTNER_CODES), "partners"),
    }


def _of(relatives: DataFrame, theirs: DataFrame) -> DataFrame:
    """The relatives of relatives: for instance the parents of partners."""
    onward = theirs.select(F.col("person_id").alias("_via"), F.col("relative_id").alias("_next"))
    found = relatives.join(onward, F.col("relative_id") == F.col("_via")).where("person_id <> _next")
    return found.select("person_id", F.col("_next").alias("relative_id")).distinct()


def ancestors(parents: DataFrame) -> DataFrame:
    """(person_id, relative_id, generations) of everyone reached over two or more parents, by the shortest way.

    Each round goes one generation up from the pairs found in the round before. Pairs already known
    are left out, so circular parentage comes to an end.
    """
    known = latest = parents.withColumn("generations", F.lit(1))
    generations = 1
    while True:
        generations += 1
        further = _of(latest, parents).join(known, ["person_id", "relative_id"], "left_anti")
        latest = stored(further.withColumn("generations", F.lit(generations)), "ancestors")
        if latest.isEmpty():
            return known.where("generations > 1")
        known = known.unionByName(latest)


def derived_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Family ties that follow from recorded ones: ancestors beyond the parents, and in-laws.

    `role` says what the relative is to the person; `is_recorded` whether any relation names the two.
    """
    src = Extracts(spark, root)
    ties = _ties(src)
    parents, siblings, partners = ties["parents"], ties["siblings"], ties["partners"]
    in_laws = {
        "parent-in-law": _of(partners, parents),
        "sibling-in-law": _of(partners, siblings).unionByName(_of(siblings, partners)).distinct(),
    }
    found = ancestors(parents).select("person_id", "relative_id", F.lit("ancestor").alias("role"), "generations")
    for role, pairs in in_laws.items():
        found = found.unionByName(pairs.select("*", F.lit(role).alias("role"), F.lit(None).cast("int").alias("generations")))
    named = src.raw("relations").select(F.col("owner_id").alias("person_id"), F.col("related_id").alias("relative_id"))
    named = named.unionByName(named.select(F.col("relative_id").alias("person_id"), F.col("person_id").alias("relative_id")))
    recorded = named.distinct().withColumn("_named", F.lit(True))
    return found.join(recorded, ["person_id", "relative_id"], "left").select(
        "person_id", "relative_id", "role", "generations", F.col("_named").isNotNull().alias("is_recorded")
    )


def relation_type_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Family relations whose either end is an organisation rather than a person."""
    src = Extracts(spark, root)
    kinds = src.raw("constituents").select("constituent_id", entity_kind().alias("kind"))
    ko = kinds.select(F.col("constituent_id").alias("_o"), F.col("kind").alias("owner_kind"))
    kr = kinds.select(F.col("constituent_id").alias("_r"), F.col("kind").alias("_rkind"))
    rel = src.distinct("relations", "rel_key", "owner_id", "related_id", "rel_group").filter(rt("rel_group") == "f")
    out = rel.join(ko, F.col("owner_id") == F.col("_o"), "left").join(
        kr, not_blank("related_id") & (F.col("related_id") == F.col("_r")), "left"
    )
    owner_kind = F.coalesce("owner_kind", F.lit("missing"))
    related_kind = F.coalesce("_rkind", F.lit("missing"))
    out = out.select("rel_key", "owner_id", owner_kind.alias("owner_kind"), "related_id", related_kind.alias("related_kind"))
    return out.filter((F.col("owner_kind") == "organisation") | F.coalesce(F.col("related_kind") == "organisation", F.lit(False)))


def code_pair_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Relation role pairs with counts, routed to a target object by label pattern."""
    src = Extracts(spark, root)
    codes = src.codes("relation_code")
    rel = src.raw("relations").select(rt("rel_code").alias("role_code"), rt("reverse_code").alias("reverse_code"))
    counted = rel.groupBy("role_code", "reverse_code").agg(F.count(F.lit(1)).alias("n_rows"))
    counted = lookup(counted, codes, F.col("role_code"), "role_label", how="inner")
    counted = lookup(counted, codes, F.col("reverse_code"), "reverse_label", how="inner")
    target = F.when(
        F.col("role_label").contains("Empl") | F.col("reverse_label").contains("Empl"), "PersonEmployment"
    ).otherwise("Unmapped Location")
    return counted.select("role_code", "reverse_code", "role_label", "reverse_label", "n_rows", target.alias("target"))


def partner_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """People whose current partner names someone else as their own current partner."""
    pairs = partner_of(Extracts(spark, root))
    back = pairs.select(F.col("person_id").alias("_b"), F.col("partner_id").alias("partners_partner_id"))
    out = pairs.join(back, F.col("partner_id") == F.col("_b"), "inner").filter(
        F.col("partners_partner_id") != F.col("person_id")
    )
    return out.select(F.col("person_id").alias("constituent_id"), "partner_id", "partners_partner_id")


# Reference SQL (DuckDB), written independently.
_PERSON = "(select constituent_id from constituents where rtrim(table_type) = 'INDIV' or (rtrim(table_type) = '' and coalesce(rtrim(gender) = 'M', false)))"

ROLE_PAIRS_SQL = f"""
select distinct rtrim(rel_code) || '-' || rtrim(reverse_code) || '_CCR' as pair_key, rtrim(rel_code) as role,
       rtrim(reverse_code) as reverse_role, false as is_denied
from relations
where rtrim(rel_group) = 'f' and rtrim(reverse_group) = 'f' and owner_id in {_PERSON} and related_id in {_PERSON}
  and rtrim(rel_code) > rtrim(reverse_code)
"""

RELATIONSHIPS_SQL = f"""
with q as (select * from relations
           where rtrim(rel_group) = 'f' and rtrim(reverse_group) = 'f' and owner_id in {_PERSON}
             and related_id in {_PERSON} and owner_id <> related_id)
select cast(rel_key as varchar) || '-' || cast(reverse_key as varchar) as rel_id, owner_id, related_id,
       rtrim(rel_code) as role, rtrim(reverse_code) as reverse_role,
       case when exists (select 1 from q m where m.rel_key = q.reverse_key)
            then cast(reverse_key as varchar) || '-' || cast(rel_key as varchar) end as inverse_id,
       case when stop_date is not null and start_date is null then created_at else start_date end as start_date,
       stop_date,
       case when modified_at < created_at then modified_at else created_at end as created_at,
       case when modified_at < created_at then created_at else modified_at end as modified_at
from q
"""

RELATION_TYPE_MISMATCHES_SQL = """
with k as (select constituent_id,
                  case when rtrim(table_type) = 'INDIV' or (rtrim(table_type) = '' and coalesce(rtrim(gender) = 'M', false)) then 'person'
                       when rtrim(table_type) in ('C', 'F', 'AL', '') then 'organisation' else 'other' end as kind
           from constituents),
r as (select distinct rel_key, owner_id, related_id from relations where rtrim(rel_group) = 'f'),
x as (select r.rel_key, r.owner_id, coalesce(ko.kind, 'missing') as owner_kind, r.related_id,
             coalesce(kr.kind, 'missing') as related_kind
      from r left join k ko on ko.constituent_id = r.owner_id
      left join k kr on kr.constituent_id = r.related_id and trim(r.related_id) <> '')
select * from x where owner_kind = 'organisation' or related_kind = 'organisation'
"""

CODE_PAIR_FREQUENCY_SQL = """
with cv as (select rtrim(code) as code, min(trim(value)) as label from code_values where code_table = 'relation_code' group by 1)
select rtrim(r.rel_code) as role_code, rtrim(r.reverse_code) as reverse_code, a.label as role_label, b.label as reverse_label,
       count(*) as n_rows,
       case when a.label like '%Empl%' or b.label like '%Empl%' then 'PersonEmployment' else 'Unmapped Location' end as target
from relations r join cv a on a.code = rtrim(r.rel_code) join cv b on b.code = rtrim(r.reverse_code)
group by 1, 2, 3, 4
"""

PARTNER_CONFLICTS_SQL = f"""
with e as (select * from (select r.*, row_number() over (partition by owner_id order by modified_at desc, rel_key desc) as rk
                          from relations r where rtrim(rel_code) in ('sp', 'lp', 'ssp', 'dsp') and owner_id in {_PERSON})
           where rk = 1),
p as (select owner_id as a, related_id as b from e where related_id in {_PERSON})
select x.a as constituent_id, x.b as partner_id, y.b as partners_partner_id
from p x join p y on y.a = x.b where y.b <> x.a
"""

DERIVED_RELATIONSHIPS_SQL = """
with recursive people as (
  select constituent_id as id from constituents
  where rtrim(table_type) = 'INDIV' or (rtrim(table_type) = '' and rtrim(gender) = 'M')),
r as (
  select rtrim(rel_code) as code, owner_id as a, related_id as b from relations
  where owner_id <> related_id and owner_id in (from people) and related_id in (from people)),
up as (select a as x, b as y from r where code = 'ch' union select b, a from r where code = 'pa'),
sib as (select a as x, b as y from r where code = 'sib' union select b, a from r where code = 'sib'),
mate as (
  select a as x, b as y from r where code in ('sp', 'lp', 'ssp', 'dsp')
  union select b, a from r where code in ('sp', 'lp', 'ssp', 'dsp')),
walk as (select x, y, 1 as n from up union select walk.x, up.y, n + 1 from walk join up on up.x = walk.y where n < 30),
ties as (
  select x, y, 'ancestor' as role, min(n) as generations from walk group by x, y having min(n) > 1
  union all select distinct mate.x, up.y, 'parent-in-law', null from mate join up on up.x = mate.y
  union all (select mate.x, sib.y, 'sibling-in-law', null from mate join sib on sib.x = mate.y
             union select sib.x, mate.y, 'sibling-in-law', null from sib join mate on mate.x = sib.y))
select x as person_id, y as relative_id, role, generations,
       exists (select 1 from relations where (owner_id = x and related_id = y) or (owner_id = y and related_id = x)) as is_recorded
from ties where x <> y
"""
