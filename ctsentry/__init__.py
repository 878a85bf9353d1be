"""ctsentry: lookalike-domain detection over Certificate Transparency data, on Spark.

Batch and streaming jobs decode CT log entries, pre-filter certificates for
brand-like names, normalise the names into a SILVER table, drop each brand's
own domains, score the rest against the protected brands for typosquatting,
combosquatting, homoglyphs and brand abuse, and serve an analyst triage queue
and a restricted partner indicator feed.
"""

__version__ = "0.1.0"
