WITH best AS (
    SELECT * FROM ${_scored_runs}
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY nrmse, run_id) = 1),
-- The defaults come first, so that any mention overrides them.
listed AS (
    SELECT run_id, unnest(range(1, 14 + len(arguments), 2)) AS position,
        ['--num-leaves', '64', '--min-data-in-leaf', '50', '--learning-rate', '0.001',
            '--feature-fraction', '1', '--bagging-fraction', '1', '--bagging-freq', '1',
            '--max-rounds', '400'] || arguments AS words
    FROM best
    WHERE search_kind = 'tuning' AND arguments IS NOT NULL),
mentions AS (
    SELECT run_id, words[position] AS flag, trim(words[position + 1]) AS text,
        if(regexp_full_match(text, '[+-]?\d+'), TRY_CAST(text AS INT), NULL) AS whole,
        if(isfinite(TRY_CAST(text AS DOUBLE)), TRY_CAST(text AS DOUBLE), NULL) AS fraction
    FROM listed
    QUALIFY position = max(position) OVER (PARTITION BY run_id, flag)),
settings AS (
    SELECT run_id,
        max(whole) FILTER (flag = '--num-leaves') AS num_leaves,
        max(whole) FILTER (flag = '--min-data-in-leaf') AS min_data_in_leaf,
        max(fraction) FILTER (flag = '--learning-rate') AS learning_rate,
        max(fraction) FILTER (flag = '--feature-fraction') AS feature_fraction,
        max(fraction) FILTER (flag = '--bagging-fraction') AS bagging_fraction,
        max(whole) FILTER (flag = '--bagging-freq') AS bagging_freq,
        max(whole) FILTER (flag = '--max-rounds') AS max_rounds
    FROM mentions GROUP BY run_id)
SELECT search_id, run_id, experiment, algorithm, nrmse, settings.* EXCLUDE (run_id)
FROM best LEFT JOIN settings USING (run_id)
