-- neighbouring stages of a pipeline whose display orders are more than one apart
SELECT pipeline_id, stage_id, display_order, next_stage_id, next_display_order FROM (
  SELECT pipeline_id, stage_id, display_order,
         lead(stage_id) OVER (PARTITION BY pipeline_id ORDER BY display_order, stage_id) AS next_stage_id,
         lead(display_order) OVER (PARTITION BY pipeline_id ORDER BY display_order, stage_id) AS next_display_order
  FROM deal_stages) WHERE next_display_order - display_order > 1
