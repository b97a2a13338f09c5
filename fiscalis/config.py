"""Vocabulary of the published ledger and the default parameters of every analysis.

Everything an analysis compares against a literal lives here, so that a caller
can override it (another department, other thresholds, other service rules)
without touching an operator.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Measure names exactly as published (case, accents and trailing spaces matter).
SAVINGS = "Epargne brute"
REVENUE = "Recettes totales hors emprunts"
FINANCING = "Capacité ou besoin de financement"
DEBT = "Stock de dette"

# Budget types exactly as published.
MAIN_BUDGET = "Budget principal"
ANNEX_BUDGET = "Budget annexe"

# Department analysed by default (codes are text: '01', '2A', '974').
DEFAULT_DEPARTMENT = "974"

# Yes / no tokens of the four flag columns after normalisation.
YES = "OUI"
NO = "NON"

FLAG_COLUMNS = ("rural", "mountain", "tourist", "priority_district")

# Default map point for a name missing from the gazetteer (latitude, longitude).
DEFAULT_POINT = (-21.1151, 55.5364)

# Alert texts, as shown to users.
ALERT_INDICATOR = "Épargne brute"
DANGER_MESSAGE_PREFIX = "Épargne brute très faible : "
POSITIVE_MESSAGE_PREFIX = "Épargne brute exceptionnelle : "
MESSAGE_SUFFIX = " €/hab"
NO_ALERT_TEXT = "Tous les budgets du périmètre restent dans les seuils."

# Annex-budget services: keyword searched in the lower-cased label, first match wins.
SERVICE_RULES = (
    ("eau", "Eau"),
    ("assain", "Assainissement"),
    ("pompe", "Pompes funèbres"),
    ("spanc", "SPANC"),
)
DEFAULT_SERVICE = "Autres"

# Savings bands of the map legend: exclusive upper bound, colour, label.
# A value at or above the last bound falls in the open top band.
SAVINGS_BANDS = (
    (0.0, "red", "Déficit"),
    (100.0, "orange", "Faible"),
    (300.0, "lightgreen", "Bonne"),
)
TOP_BAND = ("green", "Excellente")


@dataclass(frozen=True)
class Benchmarks:
    """Reference values per head, illustrative defaults rather than official statistics."""

    savings: float = 150.0
    revenue: float = 1350.0
    spending: float = 1200.0
    savings_rate: float = 11.1
    spending_ratio: float = 88.9


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds in euros per head or percent."""

    low_savings: float = -100.0
    high_savings: float = 300.0
    low_spending: float = 800.0
    high_spending: float = 2000.0
    high_spending_ratio: float = 100.0
    negative_balance: float = -50.0


@dataclass(frozen=True)
class RadarScales:
    """Divisors that bring the five profile axes to comparable scores."""

    savings: float = 500.0
    revenue: float = 2000.0
    spending: float = 2000.0
    savings_rate: float = 20.0
    efficiency: float = 100.0


@dataclass(frozen=True)
class ReportConfig:
    """Fixed parts of the rendered summary report."""

    title: str = "Épargne des communes"
    first_alerts: int = 5
    benchmarks: Benchmarks = field(default_factory=Benchmarks)
    thresholds: Thresholds = field(default_factory=Thresholds)


# The 32 raw headers of a published extract, in file order, with the ledger
# column each one maps to.
HEADER_COLUMNS = (
    ("Exercice", "fiscal_year"),
    ("Outre-mer", "overseas"),
    ("Code Insee 2024 Région", "region_code"),
    ("Nom 2024 Région", "region_name"),
    ("Code Insee 2024 Département", "department_code"),
    ("Nom 2024 Département", "department_name"),
    ("Code Siren 2024 EPCI", "group_code"),
    ("Nom 2024 EPCI", "group_name"),
    ("Strate population 2024", "population_stratum"),
    ("Commune rurale", "rural"),
    ("Commune de montagne", "mountain"),
    ("Commune touristique", "tourist"),
    ("Tranche revenu par habitant", "income_bracket"),
    ("Présence QPV", "priority_district"),
    ("Code Insee 2024 Commune", "entity_code"),
    ("Nom 2024 Commune", "entity_name"),
    ("Catégorie", "category"),
    ("Code Siren Collectivité", "authority_siren"),
    ("Code Insee Collectivité", "authority_insee"),
    ("Siret Budget", "budget_id"),
    ("Libellé Budget", "budget_label"),
    ("Type de budget", "budget_type"),
    ("Nomenclature", "accounting_standard"),
    ("Agrégat", "measure"),
    ("Montant", "amount"),
    ("Montant en millions", "amount_millions"),
    ("Population totale", "population"),
    ("Montant en € par habitant", "per_capita"),
    ("Compte 2024 Disponible", "accounts_available"),
    ("code_type_budget", "budget_type_code"),
    ("ordre_analyse1_section1", "analysis_order"),
    ("Population totale du dernier exercice", "latest_population"),
)

# Ledger columns parsed as numbers; every other mapped column stays text.
NUMERIC_COLUMNS = (
    "population_stratum",
    "income_bracket",
    "amount",
    "amount_millions",
    "population",
    "per_capita",
    "latest_population",
)
INTEGER_COLUMNS = ("fiscal_year",)

# Column order of the ledger table (row_id first, published_at last).
LEDGER_COLUMNS = (
    "row_id",
    "fiscal_year",
    "overseas",
    "region_code",
    "region_name",
    "department_code",
    "department_name",
    "group_code",
    "group_name",
    "population_stratum",
    "rural",
    "mountain",
    "tourist",
    "income_bracket",
    "priority_district",
    "entity_code",
    "entity_name",
    "category",
    "authority_siren",
    "authority_insee",
    "budget_id",
    "budget_label",
    "budget_type",
    "accounting_standard",
    "measure",
    "amount",
    "amount_millions",
    "population",
    "per_capita",
    "accounts_available",
    "budget_type_code",
    "analysis_order",
    "latest_population",
    "published_at",
)
