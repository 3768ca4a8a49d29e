"""Which company each person belongs to over time, as the landed records tell it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import records as R
from ..session import materialize
from .mapping import canonical_id, objects
from .runs import numbered_runs
from .upsert import ORDER, entity_id_for

CONTACT = "contact"


def contact_periods(records: DataFrame) -> DataFrame:
    """One row for each unbroken run of a person's records that name the same company.

    ``records`` are parsed records with their file version's ``source_tag`` and arrival. A run
    lasts until the next one of that person begins. Records without a company are passed over.
    """
    typed = R.with_typed_fields(objects(records), paths=("company_id",))
    company, own_id = R.f("company_id"), R.id_text(R.record_id())
    named = R.is_kind(company, R.NUMBER) | (R.is_kind(company, R.STRING) & (company.getField("text") != ""))
    rows = R.fence(typed, person=F.when(named & (own_id != ""), canonical_id(F.col("source_tag"))),
                   company=F.concat("source_tag", F.lit("_"), R.id_text(company)))
    rows = rows.filter(F.col("person").isNotNull()).select("person", "company", *ORDER)
    runs = materialize(numbered_runs(rows, "person", ORDER, "company", "run_number")
                       .groupBy("person", "run_number", "company")
                       .agg(F.min("first_arrived_at").alias("effective_from"), F.count("*").alias("record_count")), "runs")
    following = runs.select("person", (F.col("run_number") - 1).alias("run_number"), F.col("effective_from").alias("effective_to"))
    return runs.join(following, ["person", "run_number"], "left").select(
        "person", "run_number", "company", "effective_from", "effective_to", "record_count")


def contact_links(records: DataFrame, entities: DataFrame) -> DataFrame:
    """The periods with the entity ids of company (parent) and person (child), null where there is no such entity."""
    def known(name: str, key: str) -> DataFrame:
        return entities.select(F.col("canonical_id").alias(key), F.col("entity_id").alias(name))

    return (contact_periods(records).join(known("parent_entity_id", "company"), "company", "left")
            .join(known("child_entity_id", "person"), "person", "left")
            .select("person", "run_number", "company", "effective_from", "effective_to", "record_count", "parent_entity_id", "child_entity_id"))


def with_contacts(edges: DataFrame, links: DataFrame) -> DataFrame:
    """The relationships with every link whose both ends are known.

    A link's id comes from what it says, so that one that is already there is replaced. It can
    have ended since.
    """
    source = F.to_json(F.struct("person", "run_number", "company", "effective_from"))
    new = links.filter("parent_entity_id IS NOT NULL AND child_entity_id IS NOT NULL").select(
        entity_id_for(source).alias("relationship_id"), "parent_entity_id", "child_entity_id", F.lit(CONTACT).alias("relationship_type"),
        F.to_json(F.struct("record_count")).alias("properties"), "effective_from", "effective_to", F.col("effective_from").alias("created_at"))
    return edges.join(new, "relationship_id", "left_anti").select(*new.columns).unionByName(new)
