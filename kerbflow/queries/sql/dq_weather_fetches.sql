WITH offsets AS (
  SELECT
    station, request_year, fetched_at, page_offset,
    count(*) AS pages,
    count(*) - count(results) AS unreadable,
    max(announced) AS announced,
    max(len(results)) AS results
  FROM weather_page_results
  GROUP BY station, request_year, fetched_at, page_offset
)
SELECT
  station,
  request_year,
  fetched_at,
  sum(pages)::BIGINT AS page_count,
  sum(unreadable)::BIGINT AS unreadable_pages,
  max(announced) AS announced_results,
  coalesce(sum(results), 0)::BIGINT AS received_results,
  announced_results - len(list_intersect(
    range(1, announced_results + 1), flatten(list(range(page_offset, page_offset + results)))
  )) AS missing_results,
  missing_results IS NOT DISTINCT FROM 0 AS is_complete
FROM offsets
GROUP BY station, request_year, fetched_at
