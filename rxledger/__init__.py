"""rxledger: pharmacy-claims analytics on Spark.

Reads claim extracts, member enrollment and a drug-code dictionary; removes
denied claims and nets reversals against payments; selects members enrolled on
a date and their fills in a period; resolves product codes to generic names;
and produces per-patient cost and days of supply per drug, as DataFrames or as
JSON documents written from the executors. Around that summary it offers
data-quality, spend, adherence, incremental and streaming jobs.
"""
