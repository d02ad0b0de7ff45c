"""Fixed vocabularies and thresholds of the ownership screening rules.

Every list here is a default; the functions that use one take it as an argument, so a
team can tune a rule without touching code. Order matters wherever a list is searched
"first match wins".
"""

from __future__ import annotations

# Legal-form markers: an owner name that contains one of these (compared in upper case)
# is a legal entity, not a natural person.
LEGAL_MARKERS: tuple[str, ...] = (
    "GmbH", "AG", "KG", "SE", "UG", "OHG", "e.V.", "e. V.",
    "Stiftung", "Ltd.", "B.V.", "S.A.", "S.L.", "Inc.", "Corp.",
    "Holding", "Beteiligungs", "Verwaltungs", "& Co.", "mbH",
    "Kommanditgesellschaft", "Aktiengesellschaft", "Genossenschaft",
    "GbR", "PartG", "EWIV", "KGaA", "VVaG",
)

# Stop words: a candidate owner name that contains one of these (compared in lower case)
# is a heading, label or total row, not an owner.
STOP_WORDS: tuple[str, ...] = (
    "geschäftsanteil", "stammkapital", "nennbetrag", "laufende",
    "nummer", "betrag", "liste", "gesellschafter", "insgesamt",
    "summe", "eur", "anteil", "veränderung", "amtsgericht",
    "registergericht", "unterschrift", "datum", "liquidator",
    "geschäftsführer", "vorname", "geburtsdatum", "wohnort",
    "rechtsform", "name", "sitz", "elektronisch",
)

# Header terms that mark the owner-name column and the share column of a filed table.
NAME_COLUMN_TERMS: tuple[str, ...] = ("name", "gesellschafter", "inhaber")
SHARE_COLUMN_TERMS: tuple[str, ...] = ("anteil", "%", "betrag", "prozent")
# Header terms of a running-number column, never taken as the name column.
NUMBER_COLUMN_TERMS: tuple[str, ...] = ("nr", "lfd", "nummer")

# Header aliases of company-list CSV files, per field, in order of preference (lower case).
# The source id also accepts the list vendor's own id header.
CSV_FIELD_ALIASES: dict[str, tuple[str, ...]] = {
    "name": ("firma", "firmenname", "name", "company", "company name"),
    "city": ("ort", "stadt", "city", "location"),
    "court": ("district court", "registergericht", "gericht", "court"),
    "register_raw": ("registernummer", "register number", "hrb", "hra"),
    "source_id": ("id", "dealfront_id", "company_id"),
}

# Exact headers of company-list workbooks.
WORKBOOK_HEADERS: dict[str, str] = {
    "name": "Company Name",
    "city": "Location",
    "court": "District Court",
    "register_raw": "Register Number",
    "source_id": "ID",
}

# Register types accepted in register numbers.
REGISTER_TYPES: tuple[str, ...] = ("HRB", "HRA", "GNR", "VR", "PR")

# City key (a substring of the lower-cased city) to register court, searched in order.
CITY_COURTS: tuple[tuple[str, str], ...] = (
    ("berlin", "Berlin (Charlottenburg)"),
    ("münchen", "München"),
    ("munich", "München"),
    ("hamburg", "Hamburg"),
    ("frankfurt", "Frankfurt am Main"),
    ("köln", "Köln"),
    ("cologne", "Köln"),
    ("düsseldorf", "Düsseldorf"),
    ("stuttgart", "Stuttgart"),
    ("dortmund", "Dortmund"),
    ("essen", "Essen"),
    ("bremen", "Bremen"),
    ("leipzig", "Leipzig"),
    ("dresden", "Dresden"),
    ("hannover", "Hannover"),
    ("nürnberg", "Nürnberg"),
    ("nuremberg", "Nürnberg"),
)

# Federal state of a register court: the first city key contained in the lower-cased
# court wins, states and keys in this order.
STATE_CITY_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Bayern", ("münchen", "munich", "nürnberg", "augsburg", "würzburg", "regensburg",
                "passau", "bayreuth", "ingolstadt", "kempten", "landshut", "fürth")),
    ("Berlin", ("berlin", "charlottenburg")),
    ("Brandenburg", ("potsdam", "cottbus", "frankfurt (oder)")),
    ("Bremen", ("bremen",)),
    ("Hamburg", ("hamburg",)),
    ("Hessen", ("frankfurt", "wiesbaden", "darmstadt", "kassel", "gießen", "offenbach",
                "fulda", "marburg", "limburg", "korbach", "bad homburg", "hanau")),
    ("Mecklenburg-Vorpommern", ("rostock", "schwerin", "stralsund", "neubrandenburg")),
    ("Niedersachsen", ("hannover", "braunschweig", "osnabrück", "oldenburg", "göttingen",
                       "hildesheim", "wolfsburg", "lüneburg", "aurich", "tostedt")),
    ("Nordrhein-Westfalen", ("köln", "düsseldorf", "dortmund", "essen", "duisburg", "bochum",
                             "wuppertal", "bonn", "bielefeld", "münster", "aachen", "siegen",
                             "paderborn", "kleve", "arnsberg", "gütersloh", "hagen", "krefeld",
                             "siegburg")),
    ("Rheinland-Pfalz", ("mainz", "koblenz", "trier", "ludwigshafen", "kaiserslautern",
                         "bad kreuznach")),
    ("Saarland", ("saarbrücken",)),
    ("Sachsen", ("dresden", "leipzig", "chemnitz")),
    ("Sachsen-Anhalt", ("magdeburg", "halle", "stendal", "dessau")),
    ("Schleswig-Holstein", ("kiel", "lübeck", "flensburg", "pinneberg")),
    ("Thüringen", ("erfurt", "jena", "gera")),
    ("Baden-Württemberg", ("stuttgart", "mannheim", "karlsruhe", "freiburg", "ulm",
                           "heidelberg", "heilbronn", "konstanz")),
)

# The 16 federal states in alphabetical order: the second pass of the state lookup.
STATES_ALPHABETICAL: tuple[str, ...] = (
    "Baden-Württemberg", "Bayern", "Berlin", "Brandenburg", "Bremen", "Hamburg", "Hessen",
    "Mecklenburg-Vorpommern", "Niedersachsen", "Nordrhein-Westfalen", "Rheinland-Pfalz",
    "Saarland", "Sachsen", "Sachsen-Anhalt", "Schleswig-Holstein", "Thüringen",
)

# States searched when a court gives no state.
FALLBACK_STATES: tuple[str, ...] = ("Bayern", "Niedersachsen")

# Filed-document labels of a shareholder list, best first. Tiers 1-8 need a date in the
# label; tier 9 is any dated label with one of the generic words; tiers 10-12 are undated.
DATED_LIST_LABELS: tuple[str, ...] = (
    "List of shareholders – entry",
    "List of shareholders - entry",
    "Liste der Gesellschafter – Eintrag",
    "Liste der Gesellschafter - Eintrag",
    "Gesellschafterliste vom",
    "Liste der Gesellschafter vom",
    "Gesellschafterliste –",
    "Gesellschafterliste -",
)
DATED_GENERIC_WORDS: tuple[str, ...] = ("Gesellschafter", "shareholders")
UNDATED_LIST_LABELS: tuple[str, ...] = (
    "List of shareholders",
    "Liste der Gesellschafter",
    "Gesellschafterliste",
)

# Register types other than the wanted one that mark a search hit as wrong when they stand
# next to a space.
WRONG_REGISTER_TYPES: tuple[str, ...] = ("VR", "GNR", "PR")

# Names a file system reserves; a document key equal to one (any case) gets a prefix.
RESERVED_FILE_NAMES: tuple[str, ...] = (
    ("CON", "PRN", "AUX", "NUL")
    + tuple(f"COM{i}" for i in range(1, 10))
    + tuple(f"LPT{i}" for i in range(1, 10))
)

# Suffixes of files that are still being downloaded.
PARTIAL_SUFFIXES: tuple[str, ...] = (".crdownload", ".tmp", ".part")

# Log messages of the download stage.
NO_LIST_MESSAGE = "Keine Gesellschafterliste verfuegbar"
UNKNOWN_ERROR_MESSAGE = "Unbekannter Fehler"

# Export header of the leads file, in column order.
LEADS_HEADERS: tuple[str, ...] = (
    "ID", "Firma", "Ort", "Registergericht", "Registerart", "Registernummer",
    "Anzahl Gesellschafter", "Konfidenz", "Gesellschafter",
)

# Seconds per fetch used for backlog estimates, and the largest allowed batch.
SECONDS_PER_FETCH = 65
MAX_BATCH = 10_000
# Hourly request budget of the register site, the default run size of a download plan.
HOURLY_FETCH_BUDGET = 55
