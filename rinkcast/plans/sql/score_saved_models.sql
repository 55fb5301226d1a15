-- reads: accepted_models, inference_sets, season_features, player_directory
WITH RECURSIVE cases AS (
    SELECT model_path, lookback, family, player_id
    FROM accepted_models JOIN inference_sets USING (lookback)
), inputs AS (
    SELECT lookback, player_id, name || '_lag' || (2024 - season) AS feature, amount
    FROM inference_sets JOIN season_features USING (player_id)
    WHERE season > 2024 - lookback
), terms AS (
    SELECT model_path, unit_no, unit.bias, unit.out_weight,
        unnest(list_append(unit.terms, NULL), recursive := true)
    FROM (
        SELECT model_path, unnest(units) AS unit, generate_subscripts(units, 1) AS unit_no
        FROM accepted_models WHERE family = 'neural_nets'
    )
), activations AS (
    SELECT model_path, player_id,
        coalesce(out_weight, 0)
            * greatest(0, coalesce(bias, 0) + coalesce(sum(weight * amount), 0)) AS part
    FROM cases JOIN terms USING (model_path) LEFT JOIN inputs USING (lookback, player_id, feature)
    GROUP BY model_path, player_id, unit_no, bias, out_weight
), nodes AS (
    SELECT model_path, tree_no, generate_subscripts(tree, 1) AS node_no,
        unnest(tree, recursive := true)
    FROM (
        SELECT model_path, unnest(trees) AS tree, generate_subscripts(trees, 1) AS tree_no
        FROM accepted_models WHERE family = 'random_forests'
    )
), walks AS (
    SELECT lookback, player_id, nodes.* FROM cases JOIN nodes USING (model_path) WHERE node_no = 1
    UNION ALL
    SELECT walks.lookback, walks.player_id, nodes.*
    FROM walks
    LEFT JOIN inputs USING (lookback, player_id, feature)
    JOIN nodes
        ON nodes.model_path = walks.model_path AND nodes.tree_no = walks.tree_no
        AND nodes.node_no
            = 2 * walks.node_no + (coalesce(amount, 0) > coalesce(walks.threshold, 0))::INTEGER
    WHERE walks.feature IS NOT NULL
), parts AS (
    SELECT * FROM activations
    UNION ALL
    SELECT model_path, player_id, arg_max(coalesce(estimate, 0), node_no)
    FROM walks GROUP BY model_path, player_id, tree_no
)
SELECT model_path, lookback, family, player_id, display_name,
    if(
        family = 'neural_nets',
        coalesce(intercept, 0) + coalesce(sum(part), 0),
        coalesce(avg(part), 0)
    ) AS prediction
FROM cases
JOIN (SELECT model_path, intercept FROM accepted_models) USING (model_path)
JOIN player_directory USING (player_id)
LEFT JOIN parts USING (model_path, player_id)
GROUP BY model_path, lookback, family, player_id, display_name, intercept
