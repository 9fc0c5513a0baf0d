"""The fit model is judged on cities that it never saw."""

from __future__ import annotations

from placerank.plans import model, scoring


def test_fit_model_beats_the_plain_guess_on_unseen_cities(spark, sf001):
    predictions = model.city_fit_model(spark, sf001)
    assert predictions.columns == [*scoring.PROFILE_COLUMNS, "city_id", "score", "predicted_fit", "typical_fit", "held_out"]
    assert predictions.count() == scoring.rank_all_profiles(spark, sf001).count()
    cities = {r.held_out: r["count"] for r in predictions.select("city_id", "held_out").distinct().groupBy("held_out").count().collect()}
    assert 0.1 < cities[True] / sum(cities.values()) < 0.3
    assert predictions.where("predicted_fit is null or isnan(predicted_fit)").isEmpty()
    # Most of a score comes from survey answers that the model can't know, less where weather has priority.
    weather_first = predictions.where("first = 'Weather' and second = 'Weather'")
    for rows, share in ((predictions, 1), (weather_first, 0.9)):
        unseen = model.errors(rows).where("held_out").first()
        assert unseen.model_error < share * unseen.guess_error, unseen
