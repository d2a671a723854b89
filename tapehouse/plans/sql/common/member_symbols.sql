-- The non-empty symbols of each member list. Commas inside quotes are hidden before a line is split.
SELECT * FROM (
    SELECT batch_id, run_at, source_key AS list_name,
        string_split(unnest(lines[2:]), ',')[
            list_position(string_split(lines[1], ','), if(source_key = 'tech_index', 'Ticker', 'Symbol'))
        ] AS symbol
    FROM (
        SELECT *, regexp_split_to_array(
            array_to_string(list_transform(
                string_split(payload, '"'), lambda part, i: if(i % 2 = 0, replace(part, ',', ';'), part)), ''),
            '\r?\n') AS lines
        FROM feed_payloads WHERE feed = 'members'
    )
)
WHERE symbol <> ''
