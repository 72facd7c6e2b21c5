"""An offline stand-in for the hosted language models the jobs are written for.

`KeywordModel` answers from keyword rules and templates, so jobs can run and be tested without a model
service. It says nothing about model quality; production callers pass their own model object with the same
methods (see `galecast.operators.inference`).
"""

from __future__ import annotations

import json
import re

# Keywords that suggest each weather category, checked from the most to the least severe.
WEATHER_KEYWORDS = (
    ("Severe", ("thunder", "t-storm", "tstorm", "storm", "hail", "tornado", "hurricane", "blizzard", "severe", "damaging")),
    ("Precipitation", ("rain", "shower", "drizzle", "snow", "sleet", "flurr", "freezing", "precip", "wintry")),
    ("Cloudy", ("cloud", "overcast", "gray", "grey", "fog", "mist", "haze", "dull", "dim")),
    ("Clear", ("sun", "clear", "bright", "fair", "fine")),
)

# How each weather category maps onto the outdoor-event classes.
EVENT_BY_WEATHER = {"Clear": "Perfect", "Cloudy": "Manageable", "Precipitation": "Indoor Only", "Severe": "Dangerous"}

# Template answers of the stand-in model, by weather category.
SOLAR_BY_WEATHER = {"Clear": "high", "Cloudy": "low", "Precipitation": "low", "Severe": "low"}
CLOTHING_BY_WEATHER = {
    "Clear": "light layers and sun protection",
    "Cloudy": "a light jacket",
    "Precipitation": "waterproof jacket and shoes",
    "Severe": "stay indoors",
}
RISK_BY_WEATHER = {"Clear": "low", "Cloudy": "low", "Precipitation": "medium", "Severe": "high"}
ACTIVITY_BY_WEATHER = {"Clear": "hiking", "Cloudy": "a city walk", "Precipitation": "a museum visit", "Severe": "indoor games"}

_MEMBERS = re.compile(r"string members: ([A-Za-z_, ]+)")
_JUDGE = re.compile(r"Text: (.*)\nPredicted: (.*)\n", re.S)


def weather_category(text: str) -> str:
    """The first weather category whose keywords occur in the text (most severe first); Cloudy otherwise."""
    lower = (text or "").lower()
    for label, words in WEATHER_KEYWORDS:
        if any(w in lower for w in words):
            return label
    return "Cloudy"


class KeywordModel:
    """Deterministic keyword and template answers standing in for a hosted model."""

    reports_errors = True  # takes whole batches; it never fails

    def classify(self, texts, labels):
        out = []
        for t in texts:
            category = weather_category(t)
            event = EVENT_BY_WEATHER[category]
            if category in labels:
                out.append(category)
            elif event in labels:
                out.append(event)
            else:
                out.append(labels[0])
        return out

    def extract(self, texts, fields):
        out = []
        for t in texts:
            lower = (t or "").lower()
            category = weather_category(t)
            values = {
                "precipitation_type": next((w for w in ("snow", "sleet", "hail", "drizzle", "rain", "shower") if w in lower), None),
                "sky_condition": next((w for w in ("overcast", "cloudy", "clouds", "fog", "sunny", "clear") if w in lower), None),
                "solar_intensity": SOLAR_BY_WEATHER[category],
                "intensity": "heavy" if "heavy" in lower or category == "Severe" else "light",
                "recommended_clothing": CLOTHING_BY_WEATHER[category],
                "outdoor_risk": RISK_BY_WEATHER[category],
                "best_activity": ACTIVITY_BY_WEATHER[category],
            }
            out.append({f: values.get(f) for f in fields})
        return out

    def generate(self, prompts):
        out = []
        for p in prompts:
            judged = _JUDGE.search(p)
            if judged and "Correct or Incorrect" in p:
                out.append("Correct" if weather_category(judged.group(1)) == judged.group(2).strip() else "Incorrect")
                continue
            category = weather_category(p)
            members = _MEMBERS.search(p)
            if not members:
                out.append(f"Expect {category.lower()} conditions; plan accordingly.")
                continue
            names = [m.strip() for m in members.group(1).split(",") if m.strip()]
            templates = {
                "suitability": {"Clear": "good", "Cloudy": "marginal", "Precipitation": "poor", "Severe": "unsafe"}[category],
                "reason": f"{category} conditions expected",
                "recommendation": {
                    "Clear": "Go ahead outdoors",
                    "Cloudy": "Outdoors with a backup tent",
                    "Precipitation": "Move the ceremony under cover",
                    "Severe": "Hold the event indoors",
                }[category],
                "risk_level": {"Clear": "low", "Cloudy": "low", "Precipitation": "medium", "Severe": "high"}[category],
            }
            out.append(json.dumps({n: templates.get(n, category) for n in names}))
        return out
