"""Mixture configurations used to build the corpus."""

from dataclasses import replace

from shelfwatch.llm.mixing import Mixture, Weights

# Curated sources are upsampled well beyond their natural share, for up to three epochs.
# Sources are weighted equally within a language, so that no single crawl dominates.
TRAINING_MIXTURE = Mixture(
    domain_of_source={
        "src1": "books",
        "src2": "books",
        "src3": "news",
        "src4": "news",
        "src5": "news",
    },
    domain=Weights({"web": 0.6, "books": 0.2, "news": 0.2}),
    lang=Weights({"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, other=0.05),
    budget_share=1.0,
    max_epochs=3,
)

# The same weights for a corpus that must not repeat documents. Drops 20% of the tokens to get
# closer to the target weights.
SINGLE_EPOCH_MIXTURE = replace(TRAINING_MIXTURE, budget_share=0.8, max_epochs=1)
