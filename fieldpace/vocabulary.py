"""Portuguese report labels and the lookup tables that translate them."""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from fieldpace.sources.tables import read_table

# Crop labels mapped to English keys. Ordinals denote the first, second and third crop of a season.
CROPS = {
    "Algodão": "cotton",
    "Arroz": "rice",
    "Feijão 1ª": "dry_beans_1",
    "Feijão 2ª": "dry_beans_2",
    "Feijão 3ª": "dry_beans_3",
    "Milho 1ª": "corn_1",
    "Milho 2ª": "corn_2",
    "Soja": "soybeans",
    "Trigo": "wheat",
}

# Field activity labels mapped to English keys.
ACTIVITIES = {"Semeadura": "planting", "Colheita": "harvest"}

# Brazil's federative units: ISO 3166-2:BR code and canonical name.
STATES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AP": "Amapá",
    "AM": "Amazonas",
    "BA": "Bahia",
    "CE": "Ceará",
    "DF": "Distrito Federal",
    "ES": "Espírito Santo",
    "GO": "Goiás",
    "MA": "Maranhão",
    "MT": "Mato Grosso",
    "MS": "Mato Grosso do Sul",
    "MG": "Minas Gerais",
    "PA": "Pará",
    "PB": "Paraíba",
    "PR": "Paraná",
    "PE": "Pernambuco",
    "PI": "Piauí",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RS": "Rio Grande do Sul",
    "RO": "Rondônia",
    "RR": "Roraima",
    "SC": "Santa Catarina",
    "SP": "São Paulo",
    "SE": "Sergipe",
    "TO": "Tocantins",
}

# Alternative spellings of state names found in reports.
STATE_VARIANTS = {
    "Mato G. do Sul": "MS",
    "Mato G. Sul": "MS",
    "Rio G. do Sul": "RS",
    "Rio G. Sul": "RS",
    "Rio G. do Norte": "RN",
    "Espírito  Santo": "ES",
}

# Java regexes for a sheet's structural labels, matched against trimmed text.
CROP_HEADING = r"(?iU)\A([^\n]+?)\s*+-\s*+safra\s++([^\n]+)\z"
TABLE_HEADING = r"(?iU)\A(?:estado|unidade da federa[çc][ãa]o)\z"
TOTAL_LABEL = r"(?iU)\A[0-9]++\s*+estados?\z"
# A table header containing both substrings, such as "Média 5 anos", identifies the five-year average.
AVERAGE_FRAGMENTS = ("dia", "ano")
# Labels of table footnotes.
NOTE_LABELS = ("fonte:", "nota:", "obs:")


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables used for parsing: `(label, crop)`, `(label, state_code)` and `(state_code, state)`."""

    crop_labels: DataFrame
    state_labels: DataFrame
    state_codes: DataFrame

    def fingerprint(self) -> str:
        """Return an order-independent hash of all entries."""
        tables = (self.crop_labels, self.state_labels, self.state_codes)
        hashes = (
            table.select(xxhash64(to_json(struct("*"))).alias("entry"))
            for table in tables
        )
        [total] = (
            reduce(DataFrame.union, hashes)
            .coalesce(1)
            .agg(F.sum(col("entry").cast("decimal(20)")))
            .first()
        )
        return f"{int(total or 0) % 2**64:016x}"

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Vocabulary":
        """Load the vocabulary from the three lookup tables in `data_dir`."""
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("crop_labels", "state_labels", "state_codes")
            )
        )

    @classmethod
    def builtin(cls, spark: SparkSession) -> "Vocabulary":
        """Build the default vocabulary from this module's constants."""

        def create_lookup(
            mapping: dict[str, str], key_col: str, value_col: str
        ) -> DataFrame:
            return spark.createDataFrame(
                pa.table({key_col: list(mapping), value_col: list(mapping.values())})
            )

        state_code_by_label = {
            name: code for code, name in STATES.items()
        } | STATE_VARIANTS
        return cls(
            create_lookup(CROPS, "label", "crop"),
            create_lookup(state_code_by_label, "label", "state_code"),
            create_lookup(STATES, "state_code", "state"),
        )
