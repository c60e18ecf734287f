"""Schemas and column name constants for the registry's input tables.

Each table is stored as ``<name>.parquet`` in the tables directory. ``row_no`` is the ingestion order:
it is unique and non-null, and "first" always means the lowest ``row_no``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from firmatlas.session import apply_runtime_settings
from firmatlas.sources.storage import require_inputs


class Site:
    """Column names of ``establishments``, the snapshot of business sites."""

    DIFFUSION = "statut_diffusion_etablissement"
    STATE = "etat_administratif_etablissement"
    SIGN = "enseigne1_etablissement"
    INDUSTRY = "activite_principale_etablissement"
    STAFF = "tranche_effectifs_etablissement"
    POSTAL_CODE = "code_postal_etablissement"
    TOWN = "libelle_commune_etablissement"
    STREET_NUMBER = "numero_voie_etablissement"
    STREET_TYPE = "type_voie_etablissement"
    STREET_NAME = "libelle_voie_etablissement"
    X = "coordonnee_lambert_abscisse_etablissement"
    Y = "coordonnee_lambert_ordonnee_etablissement"
    PROCESSED_AT = "date_dernier_traitement_etablissement"

    STREET = (STREET_NUMBER, STREET_TYPE, STREET_NAME)
    ADDRESS = (*STREET, POSTAL_CODE, TOWN)


class Unit:
    """Column names of ``legal_units``, the snapshot of companies and sole traders."""

    DIFFUSION = "statut_diffusion_unite_legale"
    STATE = "etat_administratif_unite_legale"
    DENOMINATION = "denomination_unite_legale"
    LAST_NAME = "nom_unite_legale"
    FIRST_NAME = "prenom1_unite_legale"
    CATEGORY = "categorie_entreprise"
    CREATED = "date_creation_unite_legale"


# Maps each trade register filing column to its header in the published CSV files.
FILING_HEADERS = {
    "denomination": "Dénomination",
    "siren": "Siren",
    "nic": "Nic",
    "forme_juridique": "Forme Juridique",
    "code_ape": "Code APE",
    "secteur_activite": "Secteur d'activité",
    "adresse": "Adresse",
    "code_postal": "Code postal",
    "ville": "Ville",
    "num_dept": "Num. dept.",
    "departement": "Département",
    "region": "Région",
    "date_immatriculation": "Date immatriculation",
    "date_radiation": "Date radiation",
    "statut": "Statut",
    "geolocalisation": "Geolocalisation",
}


def _schema(*columns: str | tuple[str, DataType]) -> StructType:
    typed_columns = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType(
        [StructField(name, data_type) for name, data_type in typed_columns]
    )


_ROW_NO = ("row_no", LongType())

SCHEMAS = {
    "establishments": _schema(
        _ROW_NO,
        "siren",
        "siret",
        Site.DIFFUSION,
        Site.STATE,
        Site.SIGN,
        Site.INDUSTRY,
        Site.STAFF,
        Site.POSTAL_CODE,
        Site.TOWN,
        *Site.STREET,
        Site.X,
        Site.Y,
        (Site.PROCESSED_AT, TimestampNTZType()),
    ),
    "legal_units": _schema(
        _ROW_NO,
        "siren",
        Unit.DIFFUSION,
        Unit.STATE,
        Unit.DENOMINATION,
        Unit.LAST_NAME,
        Unit.FIRST_NAME,
        Unit.CATEGORY,
        (Unit.CREATED, DateType()),
    ),
    "registrations": _schema(_ROW_NO, *FILING_HEADERS),
    "certifications": _schema(
        _ROW_NO,
        "siret",
        "nom_entreprise",
        "adresse",
        "code_postal",
        "commune",
        "latitude",
        "longitude",
        "telephone",
        "email",
        "site_internet",
        "code_qualification",
        "nom_qualification",
        "url_qualification",
        "nom_certificat",
        "domaine",
        "meta_domaine",
        "organisme",
        "particulier",
        "lien_date_debut",
        "lien_date_fin",
    ),
    "stored_leads": _schema(
        _ROW_NO,
        "siret",
        "company_name",
        Site.INDUSTRY,
        Site.STAFF,
        Unit.CATEGORY,
        "address",
        Site.TOWN,
        Site.POSTAL_CODE,
        (Unit.CREATED, DateType()),
        Site.X,
        Site.Y,
    ),
    "csv_lines": _schema(_ROW_NO, "file_name", "line_text"),
    "key_lines": _schema(_ROW_NO, "file_name", "line_text"),
    "responses": _schema(
        ("attempt_id", LongType()),
        ("requested_at", TimestampNTZType()),
        ("logged_at", TimestampNTZType()),
        "runner",
        "endpoint",
        "queried_siret",
        ("status_code", IntegerType()),
        "retry_after",
        ("latency_ms", IntegerType()),
        "body",
        "error_text",
    ),
    "industries": _schema(
        _ROW_NO, "code_naf", "intitule_naf", "intitule_naf_65", "intitule_naf_40"
    ),
    "postal_a": _schema(
        _ROW_NO, "code_postal", "nom_de_la_commune", "latitude", "longitude"
    ),
    "postal_b": _schema(_ROW_NO, "code_postal", "nom_de_la_commune", "departement"),
    "postal_c": _schema(_ROW_NO, "code_postal", "nom_de_la_commune"),
    "endpoints": _schema("endpoint", "url_template", "kind"),
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a table in the tables directory."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read tables with their declared schemas, raising a single error that lists any missing ones."""
    apply_runtime_settings(spark)
    require_inputs(spark, [table_path(tables_dir, name) for name in names])
    return [
        spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
        for name in names
    ]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return read_tables(spark, tables_dir, name)[0]
