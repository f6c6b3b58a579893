-- The saved and reloaded model is the stored node table, one row per node.
SELECT DISTINCT tree, node, feature, threshold, "left", "right", value, count FROM tree_nodes
