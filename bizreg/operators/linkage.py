"""Establishments linked through shared contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizreg.functions.registry import full_identifier, normalized_email, phone_number
from bizreg.operators.graph import component_sizes, linked_components


def contact_pairs(df: DataFrame) -> DataFrame:
    """(identity, contact) pairs: valid emails and all-digit phones of 14-character identities."""
    ident = df.select(
        full_identifier().alias("CNPJ_COMPLETO"),
        normalized_email("CORREIO_ELETRONICO").alias("email"),
        phone_number().alias("phone"),
    ).where(F.length("CNPJ_COMPLETO") == 14)
    emails = ident.where(F.col("email").isNotNull()).select(
        "CNPJ_COMPLETO", F.concat(F.lit("e:"), F.col("email")).alias("contact")
    )
    phones = ident.where(F.col("phone").isNotNull()).select(
        "CNPJ_COMPLETO", F.concat(F.lit("p:"), F.col("phone")).alias("contact")
    )
    return emails.unionByName(phones)


def contact_clusters(df: DataFrame) -> DataFrame:
    """Identities in clusters of two or more linked by shared emails or phones, however long the chain."""
    labels = linked_components(contact_pairs(df), member="CNPJ_COMPLETO", key="contact")
    sized = component_sizes(labels, member="CNPJ_COMPLETO", component="component")
    return sized.select(
        "CNPJ_COMPLETO", F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size")
    )
