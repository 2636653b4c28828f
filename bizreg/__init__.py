"""bizreg: Spark jobs that refine bulk business-registry extracts into analysis-ready layers.

Landed ZIP/CSV files become a raw text layer, a cleaned layer and an enriched
gold layer; reports, profiles, audits and run metrics are DataFrame functions
over those layers. See the README for the module map.
"""

__version__ = "0.1.0"
