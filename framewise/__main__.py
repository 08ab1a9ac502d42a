from framewise.cli import main

main()
