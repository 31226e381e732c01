"""End-to-end campaign pipeline: link, encode, train and balance, score, and build the contact list."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike import presets
from lookalike.operators.encoding import EncoderModel
from lookalike.operators.model import LookalikeModel
from lookalike.plans.contacts import read_contacts, write_contact_list
from lookalike.plans.features import EncodedBuyers, build_feature_encoder
from lookalike.plans.linking import buyer_profiles
from lookalike.plans.scoring import export_scores, write_scores
from lookalike.plans.training import (
    export_balanced_set,
    build_isolation_forest,
    write_balanced_set,
)
from lookalike.sources.folders import (
    qualify_path,
    resolve_output_folder,
    read_json,
    write_json,
)
from lookalike.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

INPUTS = ("known_buyers", "dim_customer", "crosswalk", "firmographics", "prospects")

# Stages in execution order, mapped to the table each writes to the output folder.
STAGE_TABLES = {
    "buyer_profiles": "buyer_profiles",
    "buyer_features": "buyer_features",
    "balanced_training_set": "balanced_training_set",
    "score_prospects": "scores",
    "contact_list": "contact_list",
}


@dataclass(frozen=True)
class CampaignSettings:
    """All parameters that determine a campaign's outputs, other than the input data itself."""

    data_dir: str
    group: str = presets.CUSTOMER_GROUP
    year: int = presets.AS_OF_YEAR
    forest_seed: int = presets.FOREST_SEED
    smote_seed: int = presets.SMOTE_SEED


class Campaign:
    """Resumable pipeline for one output folder. Stages read only persisted tables, so a run can resume at any stage.

    A stage is finished once its completion marker exists in ``stages``. The marker is written after all
    of the stage's outputs, and partial output from an interrupted stage is overwritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: CampaignSettings
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings

    def run(self, stop_after: str | None = None) -> None:
        """Run the unfinished stages, up to and including ``stop_after``."""
        stages = list(STAGE_TABLES)
        if stop_after is not None and stop_after not in stages:
            raise ValueError(f"stop_after must be one of {stages}")
        for table_name in INPUTS:
            read_table(self.spark, self.settings.data_dir, table_name)
        finished = self.finished_stages()
        run_number = max(finished.values(), default=0) + 1
        for stage in stages[len(finished) : stages.index(stop_after or stages[-1]) + 1]:
            log.info("run %d: %s", run_number, stage)
            self._steps()[stage]()
            write_json(
                self.spark,
                self._record(stage),
                {"run": run_number, "settings": asdict(self.settings)},
            )

    def finished_stages(self) -> dict[str, int]:
        """Map each finished stage to the run number that completed it, stopping at the first unfinished stage."""
        finished = {}
        for stage in STAGE_TABLES:
            marker = read_json(self.spark, self._record(stage))
            if marker is None:
                break
            if marker["settings"] != asdict(self.settings):
                raise ValueError(
                    f"{self.folder} holds a campaign with other settings: {marker['settings']}"
                )
            finished[stage] = marker["run"]
        return finished

    def summary(self) -> DataFrame:
        """Return one row per finished stage, with the row counts of its output table."""
        stage_counts = []
        for stage_number, (stage, run_number) in enumerate(
            self.finished_stages().items(), 1
        ):
            table = self._table(stage)
            is_synthetic = (
                F.isnotnull("gap") if "gap" in table.columns else F.lit(False)
            )
            stage_counts.append(
                table.agg(
                    F.lit(stage).alias("stage"),
                    F.lit(stage_number).alias("stage_no"),
                    F.lit(run_number).alias("finished_in_run"),
                    F.count_if(~is_synthetic).alias("real_rows"),
                    F.count_if(is_synthetic).alias("synthetic_rows"),
                )
            )
        return reduce(DataFrame.unionByName, stage_counts)

    def _steps(self) -> dict[str, Callable[[], None]]:
        steps = (
            self._link,
            self._encode,
            self._train,
            self._score,
            self._list_contacts,
        )
        return dict(zip(STAGE_TABLES, steps, strict=True))

    def _link(self) -> None:
        buyer_profiles(self.spark, self.settings.data_dir, self.folder)

    def _encode(self) -> None:
        profiles = self._table("buyer_profiles")
        buyers = EncodedBuyers(
            profiles, build_feature_encoder(self.settings.year).fit(profiles)
        )
        buyers.encoder.save(self.spark, f"{self.folder}/encoder.json")
        write_table(buyers.vectors.drop("buyer_row"), f"{self.folder}/buyer_features")

    def _train(self) -> None:
        vectors = self._table("buyer_features")
        encoder = EncoderModel.load(self.spark, f"{self.folder}/encoder.json")
        forest = build_isolation_forest(encoder, seed=self.settings.forest_seed).fit(
            vectors
        )
        LookalikeModel(encoder, forest).save(self.spark, f"{self.folder}/model")
        balanced_set = write_balanced_set(
            vectors, forest, self.folder, self.settings.smote_seed
        )
        export_balanced_set(balanced_set, encoder.feature_names, self.folder)

    def _score(self) -> None:
        prospects = read_table(self.spark, self.settings.data_dir, "prospects")
        model = LookalikeModel.load(self.spark, f"{self.folder}/model")
        export_scores(
            write_scores(prospects, model, self.settings.group, self.folder),
            self.folder,
        )

    def _list_contacts(self) -> None:
        scores = self._table("score_prospects")
        write_contact_list(
            scores,
            read_contacts(self.spark, self.settings.data_dir, scores),
            self.folder,
        )

    def _table(self, stage: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{STAGE_TABLES[stage]}")

    def _record(self, stage: str) -> str:
        return f"{self.folder}/stages/{stage}.json"


def run_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    group: str = presets.CUSTOMER_GROUP,
    year: int = presets.AS_OF_YEAR,
    forest_seed: int = presets.FOREST_SEED,
    smote_seed: int = presets.SMOTE_SEED,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the campaign from the buyer list to the contact list, resuming at the first unfinished stage.

    Returns one row per finished stage. All input schemas are validated before anything is written.
    """
    settings = CampaignSettings(
        qualify_path(spark, data_dir), group, year, forest_seed, smote_seed
    )
    campaign = Campaign(spark, resolve_output_folder(spark, output_dir), settings)
    campaign.run(stop_after)
    return campaign.summary()


def full_run_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pause_after: str = "balanced_training_set",
) -> DataFrame:
    """Run the campaign through ``pause_after`` (training by default), then resume it from the persisted outputs."""
    folder = resolve_output_folder(spark, output_dir)
    Campaign(spark, folder, CampaignSettings(qualify_path(spark, data_dir))).run(
        stop_after=pause_after
    )
    return run_campaign(spark, data_dir, folder)
