WITH batch_cells AS (SELECT * FROM {{record_cells}} WHERE endpoint = '/drift') SELECT * FROM {{stability_indexes}}
