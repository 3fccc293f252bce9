-- The files that have landed by the first of two runs.
SELECT file_id FROM itinerary_lines
GROUP BY 1 HAVING min(landed_at) < TIMESTAMPTZ '2024-01-01 00:00:00+00'
