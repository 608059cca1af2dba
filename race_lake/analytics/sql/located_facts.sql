-- The facts with their circuit's country and track type.
-- uses: facts, dim_circuits
SELECT facts.*, country, track_type FROM facts LEFT JOIN dim_circuits ON facts.circuit_Id = dim_circuits.circuit_Id
