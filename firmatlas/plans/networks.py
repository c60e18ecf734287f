"""Graph analysis of business relationships: shared officers, control hierarchies and shared contact details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lower, struct, when

from firmatlas.functions.codes import pad_siret
from firmatlas.functions.contacts import usable_email, usable_phone
from firmatlas.functions.text import strip
from firmatlas.operators.ancestors import find_root_ancestors
from firmatlas.operators.components import group_by_shared_values
from firmatlas.operators.conform import filter_nonempty_key
from firmatlas.plans.payloads import company_officers
from firmatlas.sources.tables import read_table

# Composite key that identifies a person.
PERSON_FIELDS = ("nom", "prenoms", "annee_de_naissance")


def company_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group companies into connected components, linking those that share a person as an officer."""
    officers = company_officers(spark, tables_dir).withColumns(
        {name: lower(strip(name)) for name in PERSON_FIELDS}
    )
    has_person_key = expr(" AND ".join(f"{name} <> ''" for name in PERSON_FIELDS))
    officer_links = officers.select(
        col("siren").alias("node"),
        when(has_person_key, struct(*PERSON_FIELDS)).alias("value"),
    )
    return group_by_shared_values(officer_links).withColumnRenamed("node", "siren")


def ultimate_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each company's root parent through its corporate officers, flagging chains that reach a cycle."""
    corporate_officers = company_officers(spark, tables_dir).filter(
        "officer_siren <> siren"
    )
    edges = corporate_officers.groupBy(col("siren").alias("node")).agg(
        F.min("officer_siren").alias("parent")
    )
    return find_root_ancestors(edges).selectExpr(
        "node AS siren",
        "parent AS parent_siren",
        "top AS top_siren",
        "int(depth) AS depth",
        "top IS NULL AS endless",
    )


def contact_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster certified sites that share a phone number or email address, to avoid duplicate outreach."""
    certifications = filter_nonempty_key(
        read_table(spark, tables_dir, "certifications"), "siret"
    )
    # Emails contain an @ and phone numbers never do, so they can share a column without collisions.
    contacts = explode(array(usable_phone("telephone"), usable_email("email")))
    site_contacts = certifications.select(
        pad_siret("siret").alias("node"), contacts.alias("value")
    )
    return group_by_shared_values(site_contacts).toDF(
        "siret", "cluster_id", "cluster_size"
    )
