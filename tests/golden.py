"""A 30-row invented ledger with known answers, built row by row for the tests.

Each line is one budget; S, R and F are savings, revenue and financing per
head. '-' means no row and None a null value. Places and figures are made up.
"""

import datetime as dt

from pyspark.sql import types as T

from fiscalis import config

BUDGETS = [
    # fiscal_year, entity, group, budget, label, population, S, R, F
    (2021, "Roche-Claire", "G1", "main", "Roche-Claire", 1000, 100, 1000, "-"),
    (2021, "Arval", "G2", "main", "Arval", 100, 300, 2000, "-"),
    (2023, "Roche-Claire", "G1", "main", "Roche-Claire", 1000, 150, 1500, 20),
    (2023, "Rochemont", "G1", "main", "Rochemont", 200, -100, 1000, -80),
    (2023, "Roche-Noire", "G3", "main", "Roche-Noire", 800, 300, 1200, 50),
    (2023, "Arval", "G2", "main", "Arval", 100, 400, 2000, 50),
    (2023, "Petite-Évière", "G2", "main", "Petite-Évière", 300, -150, 0, None),
    (2023, "Valbrun", None, "main", "Valbrun", 100, None, 1800, 10),
    (2023, "Le Bourg", "G3", "main", "Le Bourg", 500, 0, "-", "-"),
    (2023, "Roche-Claire", "G1", "annex", "EAU ET ASSAINISSEMENT", 1000, 350, 400, "-"),
    (2023, "Roche-Noire", "G3", "annex", "SPANC", 800, 5, "-", "-"),
    (2023, "Roche-Noire", "G3", "annex", "RESEAU DE CHALEUR", 800, -120, "-", "-"),
    (2023, "Arval", "G2", "annex", "Assainissement", 100, 1, "-", "-"),
    (2023, "Le Bourg", "G3", "annex", "POMPES FUNEBRES", 500, 2, "-", "-"),
    (2023, "Valbrun", None, "annex", None, 100, 3, "-", "-"),
]

GAZETTEER = [
    ("ROCHE-CLAIRE", 10.0, 40.0), ("ROCHEMONT", 10.1, 40.2), ("PETITE-EVIERE", 10.2, 40.4),
    ("ROCHE-NOIRE", 10.3, 40.6), ("LE BOURG", 10.4, 40.8), ("ARVAL", 10.5, 41.0), ("VALBRUN", 10.6, 41.2),
]

ZONES = [
    ("Plaine", 1, "ROCHE-CLAIRE"), ("Plaine", 1, "ROCHEMONT"), ("Forêt", 3, "PETITE-EVIERE"),
    ("Rivière", 4, "ROCHE-NOIRE"), ("Rivière", 4, "LE BOURG"), ("Hauteurs", 5, "ARVAL"),
    ("Hauteurs", 5, "VALBRUN"),
]

SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("department_code", T.StringType()), T.StructField("group_name", T.StringType()),
    T.StructField("entity_code", T.StringType()), T.StructField("entity_name", T.StringType()),
    T.StructField("budget_id", T.StringType()), T.StructField("budget_label", T.StringType()),
    T.StructField("budget_type", T.StringType()), T.StructField("measure", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("population", T.DoubleType()),
    T.StructField("per_capita", T.DoubleType()), T.StructField("published_at", T.TimestampType()),
])


def ledger_rows():
    rows, row_id = [], 0
    for line, (year, name, group, kind, label, pop, s, r, f) in enumerate(BUDGETS, start=1):
        btype = config.MAIN_BUDGET if kind == "main" else config.ANNEX_BUDGET
        for measure, value in ((config.SAVINGS, s), (config.REVENUE, r), (config.FINANCING, f)):
            if value == "-":
                continue
            row_id += 1
            pc = None if value is None else float(value)
            amount = None if pc is None else pc * pop
            rows.append((row_id, year, "974", group, name, name, str(line), label, btype, measure,
                         amount, float(pop), pc,
                         dt.datetime(year + 1, 1, 1) + dt.timedelta(hours=row_id)))
    return rows


def ledger(spark):
    return spark.createDataFrame(ledger_rows(), SCHEMA)


def gazetteer(spark):
    return spark.createDataFrame(GAZETTEER, "name_key string, lat double, lon double")


def zones(spark):
    return spark.createDataFrame(ZONES, "zone string, zone_order int, name_key string")
